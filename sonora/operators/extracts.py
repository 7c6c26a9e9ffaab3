"""Monthly catalog extracts: current tables, change feeds and validity history.

Every operator here takes typed extract records (the tracks or artists
columns plus ``extract_month``) and keys its work by entity id; per-id groups
hold at most one row per extract month, so windows over an id stay small.
The month list itself (one row per extract month) is the only broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_id(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: values from its latest extract month, first and last month."""
    latest = F.max(F.struct(F.col("extract_month"), *[F.col(c) for c in columns if c != "id"]))
    per = records.groupBy("id").agg(latest.alias("l"), F.min("extract_month").alias("first_month"))
    return per.select(
        "id",
        *[F.col(f"l.{c}").alias(c) for c in columns if c != "id"],
        "first_month",
        F.col("l.extract_month").alias("last_month"),
    )


def upsert_latest(current: DataFrame | None, records: DataFrame, columns: list[str]) -> DataFrame:
    """Merge new extract records into a current table (id, columns, first_month, last_month).

    New ids are inserted and changed ids take the values of their latest
    month; ids absent from the new records keep theirs.  Merging months one by
    one or all at once gives the same table, and a repeated month changes
    nothing, because the merge is a max over (month, values) per id.
    """
    batch = latest_by_id(records, columns)
    if current is None:
        return batch
    both = current.select(batch.columns).unionByName(batch)
    latest = F.max(F.struct(F.col("last_month"), *[F.col(c) for c in columns if c != "id"]))
    per = both.groupBy("id").agg(latest.alias("l"), F.min("first_month").alias("first_month"))
    return per.select(
        "id",
        *[F.col(f"l.{c}").alias(c) for c in columns if c != "id"],
        "first_month",
        F.col("l.last_month").alias("last_month"),
    )


def extract_months(records: DataFrame) -> DataFrame:
    """(extract_month, prev_month): each month and the latest earlier one; small."""
    months = records.select("extract_month").distinct()
    return months.withColumn("prev_month", F.lag("extract_month").over(Window.orderBy("extract_month")))


def month_counts(track_records: DataFrame, artist_records: DataFrame) -> DataFrame:
    """Per extract month: track records, distinct and new tracks, distinct and new artists."""

    def per_month(records: DataFrame, prefix: str) -> DataFrame:
        id_month = records.groupBy("id", "extract_month").agg(F.count(F.lit(1)).alias("n"))
        first = F.min("extract_month").over(Window.partitionBy("id"))
        marked = id_month.withColumn("is_new", F.col("extract_month") == first)
        return marked.groupBy("extract_month").agg(
            F.sum("n").cast("bigint").alias(f"{prefix}_records"),
            F.count(F.lit(1)).cast("bigint").alias(f"{prefix}s"),
            F.count_if("is_new").cast("bigint").alias(f"new_{prefix}s"),
        )

    tracks = per_month(track_records, "track")
    artists = per_month(artist_records, "artist").drop("artist_records")
    return tracks.join(artists, "extract_month", "full").select(
        "extract_month",
        F.coalesce("track_records", F.lit(0)).cast("bigint").alias("track_records"),
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("new_tracks", F.lit(0)).cast("bigint").alias("new_tracks"),
        F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
        F.coalesce("new_artists", F.lit(0)).cast("bigint").alias("new_artists"),
    )


def popularity_changes(track_records: DataFrame) -> DataFrame:
    """Change feed between each extract month and the latest earlier one.

    One row per (extract_month, id) that was added, removed or re-rated.
    """
    catalog = track_records.select("extract_month", "id", "popularity").distinct()
    months = F.broadcast(extract_months(track_records))
    current = catalog.join(months, "extract_month").where(F.col("prev_month").isNotNull()).select(
        "extract_month", "id", F.col("popularity").alias("new_popularity")
    )
    previous = (
        catalog.join(months.withColumnRenamed("extract_month", "next_month"), F.col("extract_month") == F.col("prev_month"))
        .select(F.col("next_month").alias("extract_month"), "id", F.col("popularity").alias("old_popularity"))
    )
    change = (
        F.when(F.col("_prev").isNull(), F.lit("added"))
        .when(F.col("_cur").isNull(), F.lit("removed"))
        .when(~F.col("old_popularity").eqNullSafe(F.col("new_popularity")), F.lit("changed"))
    )
    flagged = (
        current.withColumn("_cur", F.lit(True))
        .join(previous.withColumn("_prev", F.lit(True)), ["extract_month", "id"], "full")
        .withColumn("change", change)
    )
    return flagged.where(F.col("change").isNotNull()).select(
        "extract_month", "id", "change", "old_popularity", "new_popularity"
    )


def _differs(cols: list[str], prefix: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def validity_history(records: DataFrame, value_cols: list[str]) -> DataFrame:
    """Validity history per id: a version starts at its first month and whenever values change.

    Months where the id is absent do not end a version.
    """
    per_month = records.select("id", "extract_month", *value_cols).dropDuplicates(["id", "extract_month"])
    w = Window.partitionBy("id").orderBy("extract_month")
    lagged = per_month.select(
        "*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in value_cols], F.lag("extract_month").over(w).alias("_pm")
    )
    starts = lagged.where(F.col("_pm").isNull() | _differs(value_cols, "_prev_"))
    versions = starts.select(
        F.col("id").alias("artist_id"),
        F.col("extract_month").alias("valid_from"),
        F.lead("extract_month").over(Window.partitionBy("id").orderBy("extract_month")).alias("valid_to"),
        *value_cols,
    )
    return versions.select(
        "artist_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *value_cols
    )


def merge_history(history: DataFrame, month_records: DataFrame, value_cols: list[str]) -> DataFrame:
    """Merge one extract month into a validity history.

    Each artist of the month is compared with the version that was valid then.
    If the current one differs, it is closed at the month and a new one starts.
    Rerunning any month, old or new, finds its own values and changes nothing.
    A month that was skipped can't be merged once later ones are; that fails.
    """
    month = month_records.select("id", "extract_month", *value_cols).dropDuplicates(["id"]).select(
        F.col("id").alias("artist_id"), F.col("extract_month").alias("m"), *[F.col(c).alias(f"_n_{c}") for c in value_cols]
    )
    m, since, until = F.col("m"), F.col("valid_from"), F.col("valid_to")
    both = history.join(month, "artist_id", "full").withColumn("_first", F.min("valid_from").over(Window.partitionBy("artist_id")))
    differs = (since < m) & (until.isNull() | (m < until)) & _differs(value_cols, "_n_")
    skipped = (differs & until.isNotNull()) | ((m < since) & (since == F.col("_first")))
    failure = F.raise_error(F.concat(F.lit("later months are merged already; other values came for artist "), F.col("artist_id")))

    def version(start: Column, end: Column, prefix: str = "") -> Column:
        values = [F.col(f"{prefix}{c}").alias(c) for c in value_cols]
        return F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"), end.isNull().alias("is_current"), *values)

    new = version(m, F.lit(None), "_n_")
    versions = (
        F.when(F.coalesce(skipped, F.lit(False)), F.array(version(F.coalesce(failure.cast("date"), since), until)))
        .when(since.isNull(), F.array(new))
        .when(F.coalesce(differs, F.lit(False)), F.array(version(since, m), new))
        .otherwise(F.array(version(since, until)))
    )
    return both.select("artist_id", F.explode(versions).alias("version")).select("artist_id", "version.*")


def changed_rows(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of the current table ``after`` whose id is new or has other values than in ``before``."""
    values = [c for c in columns if c != "id"]
    prev = before.select("id", *[F.col(c).alias(f"_o_{c}") for c in values], F.lit(True).alias("_seen"))
    joined = after.where("id IS NOT NULL").join(prev, "id", "left")
    return joined.where(F.col("_seen").isNull() | _differs(values, "_o_")).select(*columns)
