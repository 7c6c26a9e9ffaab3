"""Column lists and Spark schemas of the catalog tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 20 raw track columns, in table order.
TRACK_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("name", "string"),
    ("popularity", "bigint"),
    ("duration_ms", "bigint"),
    ("explicit", "bigint"),
    ("artists", "string"),
    ("id_artists", "string"),
    ("release_date", "string"),
    ("danceability", "double"),
    ("energy", "double"),
    ("key", "bigint"),
    ("loudness", "double"),
    ("mode", "bigint"),
    ("speechiness", "double"),
    ("acousticness", "double"),
    ("instrumentalness", "double"),
    ("liveness", "double"),
    ("valence", "double"),
    ("tempo", "double"),
    ("time_signature", "bigint"),
]

# The 5 raw artist columns, in table order.
ARTIST_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("followers", "double"),
    ("genres", "string"),
    ("name", "string"),
    ("popularity", "bigint"),
]

# Track columns carried into the fact table (the two list columns are dropped),
# with id, name and popularity prefixed.
_TRACK_RENAMES = {"id": "track_id", "name": "track_name", "popularity": "track_popularity"}
_ARTIST_RENAMES = {"id": "artist_id", "name": "artist_name", "popularity": "artist_popularity"}

FACT_COLUMNS: list[tuple[str, str]] = [
    (_TRACK_RENAMES.get(c, c), t) for c, t in TRACK_COLUMNS if c not in ("artists", "id_artists")
] + [(_ARTIST_RENAMES.get(c, c), t) for c, t in ARTIST_COLUMNS]

_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType()}


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    """A nullable StructType for a (name, sql type) column list."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


TRACKS_SCHEMA = struct_of(TRACK_COLUMNS)
ARTISTS_SCHEMA = struct_of(ARTIST_COLUMNS)
FACT_SCHEMA = struct_of(FACT_COLUMNS)

TRACK_RENAMES = dict(_TRACK_RENAMES)
ARTIST_RENAMES = dict(_ARTIST_RENAMES)

# Audio features used for similarity and clustering.
AUDIO_FEATURES = [
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "loudness",
]
