"""Popularity readings: deduplication, monthly snapshots, lateness, trends.

Readings arrive as a log in which re-deliveries repeat a ``reading_id``
exactly.  The monthly snapshot keeps, per entity and UTC calendar month, the
reading observed last; all trend and leader reports read that snapshot.  One
hot artist may hold a tenth of all readings, so every per-entity reduction is
a hash aggregation (combined map-side) and every per-month ranking goes
through ``top_k_per_group``, which Spark limits per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonora.functions.dates import MICROS_PER_DAY, month_close_micros, utc_month
from sonora.operators.ranking import top_k_per_group

KINDS = ("track", "artist")
MONTH_GRACE_DAYS = 7

_OUTER_SPACE = r"(?U)^\s+|\s+$"


def kind_of(entity_type: Column) -> Column:
    """Entity type trimmed of outer white space and lower-cased."""
    return F.lower(F.regexp_replace(entity_type, _OUTER_SPACE, ""))


def valid_popularity(p: Column) -> Column:
    return p.isNotNull() & (p >= 0) & (p <= 100)


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id.

    Re-deliveries are exact copies of the whole row, so removing repeated rows
    keeps one row per reading_id; grouping on every column plans as a hash
    aggregation with map-side combining (no per-column ``first`` buffers).
    """
    return readings.distinct()


def is_late(observed_at: Column, loaded_at: Column, grace_days: int = MONTH_GRACE_DAYS) -> Column:
    """Loaded at or after the first instant of the next month plus ``grace_days``."""
    return F.unix_micros(loaded_at) >= month_close_micros(utc_month(observed_at), grace_days)


def snapshot_candidates(readings: DataFrame) -> DataFrame:
    """Valid readings with kind and month: type track/artist, popularity 0..100."""
    return (
        readings.withColumn("kind", kind_of(F.col("entity_type")))
        .where(F.col("kind").isin(*KINDS) & valid_popularity(F.col("popularity")))
        .withColumn("month", utc_month(F.col("observed_at")))
    )


def reduce_to_snapshot(candidates: DataFrame) -> DataFrame:
    """Per (kind, entity, month) the latest reading (ties to greater reading_id)."""
    latest = F.max(F.struct("observed_at", "reading_id", "popularity", "followers"))
    return candidates.groupBy("kind", "entity_id", "month").agg(
        latest.alias("r"), F.count(F.lit(1)).cast("bigint").alias("readings")
    ).select(
        F.col("kind").alias("entity_type"),
        "entity_id",
        "month",
        F.col("r.popularity").alias("popularity"),
        F.col("r.followers").alias("followers"),
        "readings",
    )


def monthly_snapshot(readings: DataFrame) -> DataFrame:
    """One row per (entity_type, entity_id, month) from valid, deduplicated readings."""
    return reduce_to_snapshot(snapshot_candidates(dedup_readings(readings)))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per observed month: readings, late by a day, after the month closed, worst delay."""
    delay = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("observed_at"))
    return (
        dedup_readings(readings)
        .withColumn("month", utc_month(F.col("observed_at")))
        .withColumn("delay", delay)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("readings"),
            F.count_if(F.col("delay") > F.lit(MICROS_PER_DAY)).cast("bigint").alias("late_1d"),
            F.count_if(is_late(F.col("observed_at"), F.col("loaded_at"))).cast("bigint").alias("after_close"),
            F.floor(F.max("delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        )
    )


def reading_failures(readings: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Deduplicated readings with an array ``reasons`` of failed rules.

    Known ids are joined as one (kind, id) dimension, distinct per side.
    """
    known = (
        tracks.select(F.lit("track").alias("kind"), F.col("id").alias("entity_id"))
        .union(artists.select(F.lit("artist").alias("kind"), F.col("id").alias("entity_id")))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    r = dedup_readings(readings).withColumn("kind", kind_of(F.col("entity_type")))
    checked = r.join(known, ["kind", "entity_id"], "left")
    rules = [
        (~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), "bad_type"),
        (~valid_popularity(F.col("popularity")), "bad_popularity"),
        (F.col("kind").isin(*KINDS) & F.col("known").isNull(), "unknown_entity"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for c, n in rules]), lambda x: x.isNotNull())
    return checked.withColumn("reasons", reasons).drop("known")


def heavy_entities(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Entities receiving at least ``min_share`` of all (deduplicated) readings; exact shares.

    Counts per entity are combined map-side and checkpointed; the total is
    one scalar summed from them, so the log is read once.
    """
    from sonora.session import cut_lineage

    counts = cut_lineage(dedup_readings(readings).groupBy("entity_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "entity_id", (F.col("n") / F.lit(float(max(total, 1)))).alias("share")
    )


def distinct_entities_monthly(readings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per (month, kind) a HyperLogLog++ estimate of distinct entities read."""
    return (
        readings.withColumn("kind", kind_of(F.col("entity_type")))
        .where(F.col("kind").isin(*KINDS))
        .groupBy(utc_month(F.col("observed_at")).alias("month"), "kind")
        .agg(F.approx_count_distinct("entity_id", rsd).cast("double").alias("entities"))
    )


def with_previous_month(snapshot: DataFrame, value_cols: list[str]) -> DataFrame:
    """Snapshot rows with ``prev_<col>`` from the same entity's previous calendar month."""
    prev = snapshot.select(
        "entity_type",
        "entity_id",
        F.add_months(F.col("month"), 1).alias("month"),
        *[F.col(c).alias(f"prev_{c}") for c in value_cols],
        F.lit(True).alias("_has_prev"),
    )
    return snapshot.join(prev, ["entity_type", "entity_id", "month"], "left")


def trending(snapshot: DataFrame, kind: str, id_col: str, k: int = 10) -> DataFrame:
    """Per month the k entities with the largest gain over the previous calendar month."""
    rows = with_previous_month(snapshot.where(F.col("entity_type") == kind), ["popularity"]).where(
        F.col("_has_prev").isNotNull()
    )
    rows = rows.withColumn("delta", (F.col("popularity") - F.col("prev_popularity")).cast("bigint"))
    order = [F.desc_nulls_last("delta"), F.desc_nulls_last("popularity"), F.asc("entity_id")]
    ranked = top_k_per_group(rows, ["month"], order, k)
    return ranked.select("month", "rank", F.col("entity_id").alias(id_col), "popularity", "delta")


def monthly_leaders(snapshot: DataFrame, kind: str, id_col: str, k: int = 10) -> DataFrame:
    """Per month the k most popular entities of a kind."""
    rows = snapshot.where(F.col("entity_type") == kind)
    order = [F.desc_nulls_last("popularity"), F.asc("entity_id")]
    ranked = top_k_per_group(rows, ["month"], order, k)
    return ranked.select("month", "rank", F.col("entity_id").alias(id_col), "popularity")


def yearly_leaders(snapshot: DataFrame, kind: str, id_col: str, k: int = 10) -> DataFrame:
    """Per calendar year the k entities with the highest mean monthly popularity."""
    per = (
        snapshot.where(F.col("entity_type") == kind)
        .groupBy(F.year("month").cast("bigint").alias("year"), "entity_id")
        .agg(F.avg("popularity").alias("avg_popularity"), F.count(F.lit(1)).cast("bigint").alias("months"))
    )
    order = [F.desc_nulls_last("avg_popularity"), F.asc("entity_id")]
    ranked = top_k_per_group(per, ["year"], order, k)
    return ranked.select("year", "rank", F.col("entity_id").alias(id_col), "avg_popularity", "months")


def followers_growth(snapshot: DataFrame) -> DataFrame:
    """Month-over-month follower change per artist."""
    rows = with_previous_month(snapshot.where(F.col("entity_type") == "artist"), ["followers"])
    return rows.select(
        F.col("entity_id").alias("artist_id"),
        "month",
        "followers",
        "prev_followers",
        (F.col("followers") - F.col("prev_followers")).alias("growth"),
    )


def popularity_forecast(snapshot: DataFrame, kind: str = "artist") -> DataFrame:
    """Next-month popularity per entity from a least-squares trend over its monthly series.

    The fit is two aggregates (``regr_slope``, ``regr_intercept``) over month
    numbers, so it runs as one hash aggregation; a single-month series
    forecasts its last value.  Forecasts are clipped to 0..100.
    """
    x = (F.year("month") * 12 + F.month("month") - 1).cast("double")
    rows = snapshot.where(F.col("entity_type") == kind).withColumn("x", x).withColumn(
        "y", F.col("popularity").cast("double")
    )
    fit = rows.groupBy("entity_id").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max(F.struct("month", "y")).alias("last"),
        F.max("x").alias("last_x"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
    )
    raw = F.coalesce(F.col("intercept") + F.col("slope") * (F.col("last_x") + 1), F.col("last.y"))
    return fit.select(
        F.col("entity_id").alias("artist_id" if kind == "artist" else "track_id"),
        F.col("last.month").alias("last_month"),
        F.add_months(F.col("last.month"), 1).alias("forecast_month"),
        F.col("last.y").cast("bigint").alias("last_popularity"),
        "months",
        F.round(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 3).alias("forecast_popularity"),
    )


def genre_popularity_trend(snapshot: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (genre, month): artists with a snapshot that month and their mean popularity.

    ``genres`` holds (artist_id, genre) pairs; an artist counts in every genre
    it carries.  The join is on artist id; a hot artist has one snapshot row
    per month, so no join key grows with the reading log.
    """
    artists = snapshot.where(F.col("entity_type") == "artist").select(
        F.col("entity_id").alias("artist_id"), "month", "popularity"
    )
    return (
        artists.join(genres.select("artist_id", "genre"), "artist_id")
        .groupBy("genre", "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("artists"), F.avg("popularity").alias("avg_popularity"))
    )
