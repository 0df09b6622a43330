"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints that differ in at most two bits are linked.  Cut into two halves, two such fingerprints
have one half that differs in at most one bit, so with that bit cleared the halves are equal.  Every
fingerprint is listed under 64 keys, one for each half and cleared bit; those that meet under a key
are compared.

Keys with more than ``CROWD`` fingerprints would make too many pairs.  Their fingerprints are joined
by another exact rule: two fingerprints at most two bits apart have a common neighbour, which each
reaches by changing at most one bit, and all neighbours of one value are linked to each other.  A
value has only 65 neighbours, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.bpe import small_batches
from dockflow.plans.components import connected_components
from dockflow.session import saved, shuffled

WORDS, SEED, MOST_APART, CROWD = 3, 42, 2, 64
BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes) -> int:
    """SimHash of a text's three-word shingles: a bit is set if it is set in over half of their hashes.

    Shingles that repeat count each time.  A text of one or two words is a single shingle, one
    without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-WORDS])).tolist()
    ends = (ends[min(WORDS, len(words)) - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(text or b"") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"]]).add("fingerprint", "long")
    return docs.select("doc_id", F.encode("text", "UTF-8")).mapInArrow(run, schema)


def bits(prints: DataFrame) -> DataFrame:
    """Every fingerprint 64 times, with a ``bit`` from 0 to 63 and the value ``one`` of that bit."""
    each = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
    return each.withColumn("one", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")))


def without_bit() -> Column:
    """Key of a fingerprint and a bit: the bit's number, and its half of the fingerprint with the bit cleared."""
    rest = F.col("fingerprint").bitwiseAND(F.bitwise_not("one"))
    half = F.when(F.col("bit") < 32, rest.bitwiseAND(0xFFFFFFFF)).otherwise(F.shiftrightunsigned(rest, 32))
    return F.shiftleft(F.col("bit").cast("long"), 32).bitwiseOR(half)


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most two bits apart that connect all such pairs."""
    keys = bits(prints).select("fingerprint", without_bit().alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(keys.join(shuffled(sizes), "key"), "simhash-keys")
    few = met.where(F.col("n") <= CROWD)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(
        shuffled(few.select("key", F.col("fingerprint").alias("b"))), "key").where("a < b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_APART).select("a", "b")
    many = met.where(F.col("n") > CROWD).select("fingerprint").distinct()
    near = many.select("fingerprint", F.col("fingerprint").alias("middle")).union(
        bits(many).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("one"))))
    around = near.toDF("fingerprint", "middle").groupBy("middle").agg(F.array_sort(F.collect_list("fingerprint")).alias("all")).where("size(all) > 1")
    chains = around.select(F.col("all")[0].alias("a"), F.explode(F.slice("all", 2, 65)).alias("b"))
    return pairs.union(chains).distinct()


def linked_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    Null and empty texts have the fingerprint 0.  Null ids count as the largest; repeated rows stay
    repeated, and an empty table gives an empty result.  Other columns of ``docs`` are ignored.
    """
    placed = saved(fingerprints(docs), "fingerprints")
    prints = saved(placed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(saved(links(prints.select("fingerprint")), "links")).withColumnRenamed("node", "fingerprint")
    grouped = saved(prints.join(shuffled(groups), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    first = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    found = grouped.join(shuffled(first), "component").select("fingerprint", "component_id")
    return placed.join(shuffled(found), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
