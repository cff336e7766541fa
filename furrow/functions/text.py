"""String column helpers for names and paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_name(name: Column, expected: str) -> Column:
    """Compare a manually entered name, ignoring case and its leading and trailing spaces."""
    return F.lower(F.trim(name)) == expected.lower()


def lookup_value(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small constant mapping; return null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def raw_zone_path(path: Column) -> Column:
    """Convert a scene file's landing path to its raw zone path after promotion."""
    return F.replace(path, F.lit("/landing/"), F.lit("/raw_zone/"))
