"""Ordered series per key without one window partition per key.

Questions such as "the previous report of this station" or "how many empty reports came
before this one" are windows over a key ordered in time.  A plain ``Window.partitionBy(key)``
puts every row of a key into one task; a hub station or a busy vehicle then becomes a
straggler.  These helpers split each key's series into time buckets, run the window
inside (key, bucket), and bridge bucket boundaries through a per-(key, bucket) summary
table, which has one row per bucket whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def time_bucket(ts: Column, seconds: int = DAY_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_seconds(ts) / F.lit(seconds))


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``{prefix}{c}`` for each ``c`` in ``carry``: its value on the previous row of
    the same ``key`` in ``order``, plus ``has_prev``.

    ``order`` must be a total order within a key (add a unique tie-breaker) and non-null.
    """
    rows = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    # Last row of every (key, bucket), then the previous non-empty bucket's last row.
    tails = rows.groupBy(key, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry]))
        .alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    bridge = tails.select(key, "_bucket", F.lag("_last").over(wb).alias("_before"))
    joined = inner.join(bridge, [key, "_bucket"], "left")
    first = F.col("_rn") == F.lit(1)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col("_before")[f"_c_{c}"]).otherwise(F.col(f"_lag_{c}"))
          .alias(f"{prefix}{c}") for c in carry],
        (~first | F.col("_before").isNotNull()).alias("has_prev"))
    return out


def with_running_max(df: DataFrame, key: str, order: list[str], value: Column, bucket: Column,
                     name: str) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` over the key's rows up to and including
    this one (in ``order``).  ``value`` may be a struct, compared field by field."""
    rows = df.withColumn("_bucket", bucket).withColumn("_v", value)
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = rows.withColumn("_within", F.max("_v").over(w))
    tops = rows.groupBy(key, "_bucket").agg(F.max("_v").alias("_top"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(key, "_bucket", F.max("_top").over(wb).alias("_carry"))
    return (inner.join(carried, [key, "_bucket"], "left")
            .withColumn(name, F.greatest(F.col("_within"), F.col("_carry")))
            .drop("_bucket", "_v", "_within", "_carry"))
