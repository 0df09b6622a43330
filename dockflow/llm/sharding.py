"""Sharding of records into parts of nearly equal size by sampled splitters.

Keys are sampled with a probability in proportion to record size, and quantiles of the sample
split the key space into many narrow ranges.  The ranges are then measured over all records;
one that holds far more than its share is subdivided.  Running totals over the ranges, and
inside each range over its own records, give every record its place in the whole order, which
is cut into shards of equal size.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import saved

SAMPLES_PER_RANGE = 16
RANGES_PER_SHARD = 32
ROWS_PER_RANGE = 1_000_000


def text_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """A key that puts equal texts next to each other and still tells their rows apart."""
    own = F.lit((1 << 24) - 1)
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.bitwise_not(own.cast("long"))).bitwiseOR(
        F.xxhash64(doc_id).bitwiseAND(own))


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    known = F.lit(splitters)

    def halve(at: Column, _: Column) -> Column:
        middle = F.floor((at.low + at.high) / 2).cast("int")
        below = F.get(known, middle) <= key
        return (F.when(at.low >= at.high, at)
                .when(below, F.struct((middle + 1).alias("low"), at.high.alias("high")))
                .otherwise(F.struct(at.low.alias("low"), middle.alias("high"))))

    start = F.struct(F.lit(0).alias("low"), F.lit(len(splitters)).alias("high"))
    steps = F.sequence(F.lit(1), F.lit(len(splitters).bit_length() + 1))
    return F.aggregate(steps, start, halve).low


def shard_by_size(records: DataFrame, shards: int, size: str = "size", key: str = "key") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1, sizes equal to within one record) and ``slot``.

    ``size`` must be positive and ``key`` a BIGINT; both must be present.  Slots number a
    shard's records from 0 without a gap, in key order.  Records with equal keys, repeated rows
    included, may be parted where a shard is full.  An empty table gives an empty result.
    """
    columns = records.columns
    rows = saved(records.select("*", F.monotonically_increasing_id().alias("_row")), "records")
    whole = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(size), F.lit(1)).alias("bytes")).first()
    ranges = max(shards * RANGES_PER_SHARD, ceil(whole.n / ROWS_PER_RANGE))

    chance = F.col(size) * (ranges * SAMPLES_PER_RANGE / whole.bytes)
    drawn = F.abs(F.xxhash64("_row", key) % 1_000_000_007) / 1_000_000_007 < chance
    sample = sorted(r[0] for r in rows.where(drawn).select(key).collect())  # ranges * SAMPLES_PER_RANGE expected
    splitters = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)} if sample else ())

    placed = rows.withColumn("_range", range_of(F.col(key), splitters))
    fair = whole.bytes / ranges
    parts = placed.groupBy("_range").agg(F.ceil(F.sum(size) / (3 * fair)).alias("_parts"))
    placed = saved(placed.join(F.broadcast(parts), "_range").withColumn(
        "_part", F.pmod(F.xxhash64("_row"), "_parts")).drop("_parts"), "ranges")

    # At most a few times ``ranges`` rows: their running totals take one task.
    order = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range", "_part").agg(F.sum(size).alias("s"), F.count("*").alias("n")).select(
        "_range", "_part", F.coalesce(F.sum("s").over(order), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("n").over(order), F.lit(0)).alias("_rows_before"))
    inside = Window.partitionBy("_range", "_part").orderBy(key, "_row")
    total = F.lit(whole.bytes).cast("decimal(30,0)")
    placed = saved(
        placed.withColumn("_to", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_nth", F.row_number().over(inside)).join(F.broadcast(starts), ["_range", "_part"])
        .select(*columns, (F.col("_rows_before") + F.col("_nth") - 1).alias("_place"),
                F.least(F.floor((F.col("_bytes_before") + F.col("_to") - F.col(size) / 2) * shards / total),
                        F.lit(shards - 1)).cast("int").alias("shard")), "shards")
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *columns, "shard", (F.col("_place") - F.col("_first")).alias("slot"))
