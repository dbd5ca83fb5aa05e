"""Key handling of both feeds: rename to the join key, drop missing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.schemas import JOIN_KEY


def rename_key(df: DataFrame, source: str = "id", key: str = JOIN_KEY) -> DataFrame:
    """Rename the top-level ``id`` to the join key; a feed without ``id`` passes through."""
    return df.withColumnRenamed(source, key)


def drop_missing_keys(df: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Keep rows whose key is not null; empty, padded and repeated keys stay.

    The predicate is a plain ``IS NOT NULL``, which Catalyst pushes into the
    Parquet scan as a pushed filter.
    """
    return df.where(F.col(key).isNotNull())
