"""Recommendation lists held as one JSON object per file: artist id -> ranked related ids.

``{"a1": ["a2", "a3"], "a2": []}`` becomes the edge table
(artist_id, rank, related_id) with ranks from 1.  A JSON object is not
splittable, so each file is read whole by one task; large collections come
as many files, which spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_related_objects(spark: SparkSession, path: str) -> DataFrame:
    """Edges (artist_id, rank, related_id) from JSON-object files at ``path``.

    A file that is not such an object fails the read.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", "map<string,array<string>>", {"mode": "FAILFAST"}).alias("m"))
    per_artist = parsed.select(F.explode("m").alias("artist_id", "related"))
    return per_artist.select("artist_id", F.posexplode("related").alias("pos", "related_id")).select(
        "artist_id", (F.col("pos") + 1).cast("bigint").alias("rank"), "related_id"
    )

