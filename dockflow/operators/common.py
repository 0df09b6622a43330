"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension table, by an estimate from its row count and column types, that joins
# broadcast to every task.  Larger ones join by shuffle, where AQE splits partitions of hot keys.
BROADCAST_MAX_BYTES = 128 << 20


def row_bytes(df: DataFrame) -> int:
    """Room that a row takes in memory: 8 bytes a number, 64 a text or nested value."""
    return 16 + sum(8 if isinstance(f.dataType, (T.NumericType, T.DatetimeType, T.BooleanType)) else 64 for f in df.schema)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast join for ``df`` only after checking its size.

    Its rows are counted up to the limit.  Tables above it are returned unchanged.
    """
    most = max_bytes // row_bytes(df)
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def is_number(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def positive_number(c: Column) -> Column:
    """A number above zero (NaN compares above every number in Spark, so exclude it)."""
    return is_number(c) & (c > F.lit(0.0))


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where copies of a key are identical rows.

    Implemented as a hash aggregate on the key with map-side partial aggregation, so a
    key repeated many times is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])
