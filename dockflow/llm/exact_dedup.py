"""Exact de-duplication of whole texts by recipes of content-defined chunks.

A text is cut where a hash of its last eight bytes says so, hence equal texts are cut alike.
Every chunk gets a 128-bit identifier.  The identifiers are verified: distinct chunks are
brought together once, and an identifier that two different chunks share is replaced by the
chunks themselves.  Texts are then equal exactly where their ordered identifier lists are, and
only these short lists are grouped and joined.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.bpe import small_batches
from dockflow.session import saved

CUT_BITS, SHORTEST, LONGEST = 11, 512, 65_536  # a cut after 2 KB on average
MIX = np.uint64(0x9E3779B97F4A7C15)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text where its content says so, into chunks of ``SHORTEST`` to ``LONGEST`` bytes."""
    n = len(text)
    if n <= SHORTEST:
        return [text] if n else []
    windows = np.ndarray(n - 7, "<u8", text, strides=(1,))
    cuts = (np.flatnonzero(windows * MIX >> np.uint64(64 - CUT_BITS) == 0) + 8).tolist()
    out, start = [], 0
    while start < n:
        k = bisect_left(cuts, start + SHORTEST)
        end = min(cuts[k] if k < len(cuts) else n, start + LONGEST, n)
        out.append(text[start:end])
        start = end
    return out


def distinct_chunks(docs: DataFrame) -> DataFrame:
    """Each different (identifier, chunk) once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = {c for t in batch.column(0).to_pylist() if t for c in chunks(t)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(c) for c in found], pa.binary()),
                 pa.array(found, pa.binary())], ["chunk_id", "chunk"])

    return docs.select(F.encode("text", "UTF-8")).mapInArrow(run, "chunk_id binary, chunk binary").distinct()


def recipes(docs: DataFrame, shared_ids: frozenset[bytes] = frozenset()) -> DataFrame:
    """Replace ``text`` by ``recipe``, its ordered chunk identifiers; null and empty texts have none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                parts = chunks(text) if text else []
                ids = [xxhash.xxh3_128_digest(c) for c in parts]
                out.append([b"=" + c if i in shared_ids else i for i, c in zip(ids, parts)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(out, pa.list_(pa.binary()))], [*batch.schema.names[:-1], "recipe"])

    others = docs.drop("text")
    schema = T.StructType([*others.schema.fields, T.StructField("recipe", T.ArrayType(T.BinaryType()))])
    return docs.select(*others.columns, F.encode("text", "UTF-8")).mapInArrow(run, schema)


def exact_groups(docs: DataFrame, most_shared: int = 100_000) -> DataFrame:
    """Group equal texts; of each group, one row with the largest ``doc_id`` is kept.

    Returns the columns of ``docs`` without ``text``, and ``keep_id``, ``group_size``, ``kept``.
    Null counts as an empty text.  Rows that repeat a ``doc_id`` and its text count one by one,
    and one of them is kept; a null ``doc_id`` counts as the smallest.  ``most_shared`` bounds
    the identifiers that different chunks share, of which hashing leads to expect none.
    """
    shared = (distinct_chunks(docs).groupBy("chunk_id").agg(F.count("*").alias("n")).where("n > 1")
              .limit(most_shared + 1).collect())
    if len(shared) > most_shared:
        raise ValueError("too many different chunks share an identifier")
    rows = saved(recipes(docs, frozenset(bytes(r.chunk_id) for r in shared))
                 .withColumn("recipe_row", F.monotonically_increasing_id()), "recipes")
    groups = saved(rows.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "recipe_row")).alias("keep"), F.count("*").alias("n")).where("n > 1"), "groups")
    joined = rows.join(groups, "recipe", "left")
    return joined.select(
        *(rows[c] for c in docs.columns if c != "text"),
        F.when(F.col("n").isNull(), rows.doc_id).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.recipe_row") == F.col("recipe_row"), F.lit(True)).alias("kept"))
