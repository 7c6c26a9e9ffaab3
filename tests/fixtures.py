"""A small hand-built catalog covering the flattening and join rules.

Every value is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonora.schemas import ARTISTS_SCHEMA, TRACKS_SCHEMA

ARTISTS = [
    ("a1", 1000.0, "['pop', 'hip hop']", "Ada", 90),
    ("a2", None, "[]", "Bo", 90),
    ("a3", 500.0, '["children\'s music"]', "Ada", 40),
    ("a4", 9000.0, "['jazz']", "Cy", 99),
]

# id, name, popularity, id_artists, release_date, loudness
_TRACKS = [
    ("t1", 'Say "Hi", Bo', 80, "['a1']", "2020-05-17", -4.0),
    ("t2", "Duet", 80, "['a1', 'a2']", "1999", -8.0),
    ("t3", None, 10, "['a3', 'a9']", "1975-03", -20.0),
    ("t4", "Orphan", 95, "['a9']", "2001", -1.0),
    ("t5", "Empty", 50, "[]", "2002", -2.0),
    ("t6", "Absent", 50, None, "2003", -3.0),
    ("t7", "Twice", 30, "['a2', 'a2']", "2004", -2.0),
]


def track_row(tid, name, pop, id_artists, release_date, loudness):
    return (
        tid, name, pop, 200000, 0, id_artists, id_artists, release_date,
        0.5, 0.5, 5, loudness, 1, 0.1, 0.1, 0.0, 0.1, 0.5, 120.0, 4,
    )


def edge_tracks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([track_row(*t) for t in _TRACKS], TRACKS_SCHEMA)


def edge_artists(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ARTISTS, ARTISTS_SCHEMA)
