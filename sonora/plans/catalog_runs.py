"""The monthly run on a growing catalog.

Each extract month is merged into the current tracks, artists and fact tables,
and the dashboard tiles are refreshed from what it changed.  A run that was
stopped continues with the first month that isn't finished.

Tiles need distinct artists over all tracks, so the run also keeps one row per
credited artist (how many tracks, and their exact loudness total, both updated
by the difference that a month makes), and for every bucket of tracks and of
artists its totals and best rows.  A month's tiles come from these alone.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonora.functions.missing import nan_to_null
from sonora.operators import extracts as ex
from sonora.operators import reports
from sonora.operators.fact import FACT_NAMES, build_fact, known_artists, track_credits
from sonora.plans import inputs
from sonora.plans.extract_jobs import ARTIST_NAMES, TRACK_NAMES, extract_artists, extract_tracks, months_of
from sonora.schemas import ARTIST_COLUMNS, FACT_COLUMNS, TRACK_COLUMNS
from sonora.session import new_run_dir, together
from sonora.sources.monthly import MonthlyTable, MonthlyTables

#: Loudness totals are exact, so that adding and taking away leaves no error.
EXACT = "decimal(38,17)"

_CREDITED = f"artist_id string, artist_name string, followers double, artist_popularity bigint, tracks bigint, measured bigint, loudness {EXACT}"


def _schema(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


class Catalog:
    """The tables that the monthly run keeps under one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.tables = MonthlyTables(spark, root, buckets)
        table = lambda *of: MonthlyTable(self.tables, *of)
        self.tracks = table("tracks", _schema(TRACK_COLUMNS), "id")
        self.artists = table("artists", _schema(ARTIST_COLUMNS), "id")
        self.fact = table("fact", _schema(FACT_COLUMNS), "track_id", ["artist_popularity", "artist_id", "track_id"])
        self.credited = table("credited_artists", _CREDITED, "artist_id")
        self.best_tracks = table("best_tracks", "part int, total bigint, track_id string, track_name string, track_popularity bigint", "part")
        self.best_artists = table("best_artists", "part int, total bigint, total_followers double, artist_id string, artist_name string, followers double, artist_popularity bigint, avg_loudness double", "part")


def _merge_records(current: MonthlyTable, month: date, records: DataFrame, names: list[str]) -> DataFrame:
    """Merge a month's latest values per id into a table; returns the rows that differ from the ones before."""
    changed = current.tables.hold(ex.changed_rows(current.rows(), ex.latest_by_id(records, names), names))
    current.put(month, changed, changed)
    return changed


def merge_month(catalog: Catalog, month: date, archives: DataFrame) -> tuple[set[int], DataFrame]:
    """Merge a month's archives into tracks, artists and fact.

    Only tracks that changed, or credit an artist that did, are joined again,
    and only their buckets are written.  Returns the fact's new buckets and the
    change in every artist's tracks.
    """
    tracks, artists = together(
        catalog.tables.spark,
        lambda: _merge_records(catalog.tracks, month, extract_tracks(archives), TRACK_NAMES),
        lambda: _merge_records(catalog.artists, month, extract_artists(archives), ARTIST_NAMES),
    )
    now = catalog.tracks.rows()
    crediting = track_credits(now).join(artists.select(F.col("id").alias("artist_ref")), "artist_ref", "left_semi")
    hold = catalog.tables.hold
    affected = hold(tracks.select(F.col("id").alias("track_id")).union(crediting.select("track_id")).distinct())
    before = catalog.fact.rows().join(affected, "track_id", "left_semi")
    after = hold(build_fact(now.join(affected.select(F.col("track_id").alias("id")), "id", "left_semi"), catalog.artists.rows()))
    gained = _per_artist(after, 1).unionByName(_per_artist(before, -1)).groupBy("artist_id").agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in (("tracks", "bigint"), ("measured", "bigint"), ("loudness", EXACT))]
    )
    buckets = catalog.fact.put(month, affected, after)
    return buckets, _credited_rows(catalog, artists, gained)


def _per_artist(fact: DataFrame, sign: int) -> DataFrame:
    """Each artist's number of tracks, of those with a loudness, and their loudness, added or taken away."""
    loudness = nan_to_null(F.col("loudness")).cast(EXACT)
    pairs = fact.groupBy("artist_id", "track_id").agg(F.max(loudness).alias("loudness"))
    return pairs.groupBy("artist_id").agg(
        (F.count(F.lit(1)) * sign).alias("tracks"),
        (F.count("loudness") * sign).alias("measured"),
        (F.coalesce(F.sum("loudness"), F.lit(0)) * sign).cast(EXACT).alias("loudness"),
    )


def _credited_rows(catalog: Catalog, artists: DataFrame, gained: DataFrame) -> DataFrame:
    """New rows of credited artists: those whose own values changed or whose tracks did; ``tracks`` may be 0."""
    totals = ["tracks", "measured", "loudness"]
    parts = [
        catalog.credited.rows().select("artist_id", *totals, F.lit(True).alias("credited"), F.lit(False).alias("new")),
        gained.select("artist_id", *totals, F.lit(True).alias("credited"), F.expr("tracks != 0 OR measured != 0 OR loudness != 0").alias("new")),
        artists.select(F.col("id").alias("artist_id"), *[F.lit(0).alias(c) for c in totals], F.lit(False).alias("credited"), F.lit(True).alias("new")),
    ]
    summed = reduce(DataFrame.unionByName, parts).groupBy("artist_id").agg(*[F.sum(c).alias(c) for c in totals], F.max("credited").alias("credited"), F.max("new").alias("new"))
    summed = summed.where("credited AND new").drop("credited", "new")
    return known_artists(catalog.artists.rows()).join(summed, "artist_id").select(
        "artist_id", "artist_name", "followers", "artist_popularity", "tracks", "measured", F.col("loudness").cast(EXACT).alias("loudness")
    )


def _best(rows: DataFrame, key: str, measures: list[str], k: int) -> DataFrame:
    """The rows that are among the ``k`` highest of their part by any measure."""
    ranks = [F.row_number().over(Window.partitionBy("part").orderBy(F.desc_nulls_last(m), key)) for m in measures]
    ranked = rows.select("*", *[rank.alias(f"_rank{i}") for i, rank in enumerate(ranks)])
    return ranked.where(F.least(*[F.col(f"_rank{i}") for i in range(len(ranks))], F.lit(k + 1)) <= k)


def refresh_tiles(catalog: Catalog, month: date, fact_buckets: set[int], credited: DataFrame, k: int = reports.DEFAULT_K) -> DataFrame:
    """The eight tiles after a month, in long form, from the buckets that it changed and the others' stored summaries."""
    together(
        catalog.tables.spark,
        lambda: _refresh_best_tracks(catalog, month, fact_buckets, k),
        lambda: _refresh_best_artists(catalog, month, credited, k),
    )
    return tiles_as_of(catalog, month, k)


def _parts(catalog: Catalog, buckets: set[int]) -> DataFrame:
    return catalog.tables.spark.createDataFrame([(b,) for b in sorted(buckets)], "part int")


def _refresh_best_tracks(catalog: Catalog, month: date, buckets: set[int], k: int) -> None:
    tracks = reports.per_track(catalog.fact.rows(buckets=buckets)).withColumn("part", catalog.fact.bucket())
    tracks = tracks.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy("part")))
    columns = ["part", "total", "track_id", "track_name", "track_popularity"]
    catalog.best_tracks.put(month, _parts(catalog, buckets), _best(tracks, "track_id", ["track_popularity"], k).select(*columns))


def _refresh_best_artists(catalog: Catalog, month: date, credited: DataFrame, k: int) -> None:
    credited = catalog.tables.hold(credited)
    buckets = catalog.credited.put(month, credited, credited.where("tracks > 0"))
    artists = catalog.credited.rows(buckets=buckets).withColumn("part", catalog.credited.bucket())
    artists = artists.withColumn("avg_loudness", F.when(F.col("measured") > 0, F.col("loudness").cast("double") / F.col("measured")))
    whole = Window.partitionBy("part")
    artists = artists.withColumns({"total": F.count(F.lit(1)).over(whole), "total_followers": F.sum("followers").over(whole)})
    columns = ["part", "total", "total_followers", "artist_id", "artist_name", "followers", "artist_popularity", "avg_loudness"]
    best = _best(artists, "artist_id", ["followers", "artist_popularity", "avg_loudness"], k)
    catalog.best_artists.put(month, _parts(catalog, buckets), best.select(*columns))


def tiles_as_of(catalog: Catalog, month: date, k: int = reports.DEFAULT_K) -> DataFrame:
    """The eight tiles from the stored summaries of all buckets."""
    tracks, artists = catalog.best_tracks.rows(month), catalog.best_artists.rows(month)
    tiles = reports.dashboard_tiles(artists.drop("avg_loudness"), tracks, artists.select("artist_id", "avg_loudness"), k)
    for name, rows, column in (("total_tracks", tracks, "total"), ("total_artists", artists, "total"), ("total_followers", artists, "total_followers")):
        each = rows.groupBy("part").agg(F.first(column).alias("value"))
        tiles[name] = each.agg(F.coalesce(F.sum("value"), F.lit(0)).alias(name))
    return reports.long_report(tiles)


def run_months(archives: DataFrame, root: str, buckets: int = 8, tiles: bool = True) -> Catalog:
    """Job: merge every month that isn't finished yet, and write its tiles; finished months aren't read again.

    A folder whose first month was merged without ``tiles`` never has any.
    """
    catalog = Catalog(archives.sparkSession, root, buckets)
    for month in months_of(archives):
        if month in catalog.tables.months():
            continue
        catalog.tables.begin(month)
        changes = merge_month(catalog, month, archives.where(F.col("extract_month") == F.lit(month)))
        if tiles:
            refresh_tiles(catalog, month, *changes).coalesce(1).write.mode("overwrite").parquet(f"{root}/tiles/as_of_month={month}")
        catalog.tables.finish(month)
    return catalog


def dashboard_history(catalog: Catalog) -> DataFrame:
    """The tiles of all finished months."""
    columns = "tile string, rank bigint, entity_id string, entity_name string, value double"
    months = catalog.tables.months()
    if not months:
        return catalog.tables.spark.createDataFrame([], f"as_of_month date, {columns}")
    tiles = catalog.tables.spark.read.schema(f"{columns}, as_of_month date").parquet(f"{catalog.tables.root}/tiles")
    return tiles.where(F.col("as_of_month").isin(months)).select("as_of_month", *tiles.columns[:-1])


def catalog_dashboard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight dashboard tiles as they stood after each extract month."""
    return dashboard_history(run_months(inputs.catalog_archives(spark, base_dir), new_run_dir(spark, "catalog")))


def fact_merge_monthly_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after all extract months, merged one by one."""
    return run_months(inputs.catalog_archives(spark, base_dir), new_run_dir(spark, "catalog"), tiles=False).fact.rows().select(*FACT_NAMES)
