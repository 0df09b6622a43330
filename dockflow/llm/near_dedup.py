"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

1. Five-word shingles are counted in hash buckets over all documents; a shingle weighs its number
   of occurrences in the text, and less where many documents share it.
2. Improved consistent weighted sampling draws, for each of ``BANDS * ROWS`` seeds, one shingle
   with a probability in proportion to weight; two texts agree on a draw with the probability of
   their weighted Jaccard similarity.  Texts that agree on a whole band are candidates.
3. Candidates are verified by their exact weighted Jaccard similarity.

Copies with equal word sequences are represented by one of them.  In a band's bucket of more than
``BLOCK`` texts, all are compared with one pivot only: texts similar to it are connected through it.
Those that are not, and the texts which the triangle inequality does not rule out as their partners,
are left over.  An exact join finds every similar pair among them that is not connected yet: two
similar texts must share one of their rarest shingles, so texts that have only a common passage do
not meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.bpe import small_batches
from dockflow.plans.components import connected_components
from dockflow.session import saved

WORDS, BANDS, ROWS, BLOCK = 5, 14, 4, 8
BUCKET_BITS, COUNT_BITS = 18, 20
MOST_KEYS = 50_000  # keys that a task holds before it passes them on
SPREAD = 32  # tasks over which a class's documents are dealt
MASS_STEP = 0.05  # width of the classes of total weight, as a difference of logarithms
SLACK = 1 - 1e-6  # bounds are lowered by rounding errors
LEAST_WEIGHT, RARE = 0.75, 0.01  # a shingle in more than RARE of all documents weighs less, down to LEAST_WEIGHT
_random = np.random.default_rng(7)
SEEDS = _random.integers(0, 1 << 63, BANDS * ROWS, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
LETTERS = _random.integers(0, 1 << 63, 256, np.int64).astype(np.uint64)
#: Quantiles of the gamma distribution of shape 2, at even steps.
GAMMA = np.sort(_random.standard_gamma(2, 1 << 20))[8::16].astype(np.float32)
LOG_GAMMA = np.log(GAMMA)
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.full(size, x)) for x in (BASE, inverse))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2^64."""
    up, down = power_table(1 << max(17, (n - 1).bit_length()))
    return up[:n], down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of all five-word shingles of a text, repeats included.

    A text of one to four words is a single shingle; one without words has none.
    """
    data = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
    space = SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A polynomial hash of each word, from running sums; inverse powers move it to the word's start.
    power, inverse = powers(len(data))
    total = np.cumsum(LETTERS[data] * power, dtype=np.uint64)
    word = mixed((total[ends - 1] - total[starts - 1]) * inverse[starts])
    n = max(len(word) - WORDS + 1, 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(word))):
        out = mixed(out * BASE + word[i:i + n])
    return np.sort(out)


def weights(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their TF-IDF weights."""
    own, times = np.unique(found, return_counts=True)
    return own, times * idf[own >> np.uint64(64 - BUCKET_BITS)]


def signature(own: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from the least value that consistent weighted sampling gives each seed."""
    logs, least = np.log(weight).astype(np.float32), np.empty(len(SEEDS), np.float32)
    block = max(1, 32_768 // len(own))
    for k in range(0, len(SEEDS), block):
        x = mixed(own * SEEDS[k:k + block, None])
        r = GAMMA[x & np.uint64(0xFFFF)]
        shift = (x >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        level = np.floor(logs / r + shift)
        least[k:k + block] = (LOG_GAMMA[x >> np.uint64(48)] - r * (level - shift + 1)).min(axis=1)
    bands = least.view(np.uint32).astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mixed(key * BASE + bands[:, i] + np.uint64(1))
    return key.view(np.int64)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight factor of each shingle bucket, from how many of all documents have shingles there.

    The number of buckets is fixed.  What an even spread would put into a bucket is taken off, so
    the result depends on the share of documents that hold a shingle, not on their number.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                np.add.at(total, (np.unique(shingles(text)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
                total[-1] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((1 << BUCKET_BITS) + 1)
    total[np.asarray(found["bucket"])] = np.asarray(found["n"])
    share = np.maximum(total[:-1] - np.median(total[:-1]), 0) / max(total[-1], 1)
    drop = np.log(np.maximum(share, RARE) / RARE) / np.log(1 / RARE)
    return (1 - (1 - LEAST_WEIGHT) * np.minimum(drop, 1)).astype(np.float32)


def sketches(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Replace ``text`` by a digest of its words, its total weight, band keys and shingles (uint32)."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            digest, mass, keys, kept = [], [], [], []
            for text in batch.column(1).to_pylist():
                digest.append(xxhash.xxh3_128_digest(b" ".join((text or "").encode().split())))
                found = shingles(text)
                own, weight = weights(found, shared.value)
                mass.append(float(weight.sum()))
                keys.append(signature(own, weight) if len(own) else [])
                kept.append((found >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digest, pa.binary()), pa.array(mass), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(kept, pa.binary())], ["doc_id", "digest", "mass", "bands", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, digest binary, mass double, bands array<long>, shingles binary")


def similarities(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Weighted Jaccard similarity of each pair (a, b) of rows of ``texts``."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)
    pairs = saved(pairs, "pairs")
    paired = saved(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "paired")
    texts = texts.join(paired, "row", "left_semi")  # the shingles of other texts need not move

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def weighed(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
            return weights(np.frombuffer(packed, np.uint32).astype(np.uint64) << np.uint64(32), shared.value)

        for batch in small_batches(batches):
            out = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                (x, wx), (y, wy) = weighed(one), weighed(other)
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                common = np.minimum(wx[i], wy[j]).sum()
                out.append(float(common / (wx.sum() + wy.sum() - common)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out)], ["a", "b", "similarity"])

    side = lambda name: texts.select(F.col("row").alias(name), F.col("shingles").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(run, "a long, b long, similarity double"))


def holders(texts: DataFrame) -> np.ndarray:
    """Rank of each of a fixed number of hash buckets by how many ``texts`` have shingles there."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                total[np.unique(np.frombuffer(packed, np.uint32) >> np.uint32(32 - COUNT_BITS))] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["bucket", "n"])

    found = texts.select("shingles").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << COUNT_BITS, np.int64)
    total[np.asarray(found["bucket"])] = np.asarray(found["n"])
    return total.argsort(kind="stable").argsort().astype(np.int32)


def rare_keys(texts: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """Keys of the rarest shingles of ``texts`` (row, team, size, shingles).

    Of two similar texts, the lighter one has a key with ``light`` that the other has without it:
    the first shingle that they share, in order of rarity, and the lighter one's class of weight.
    ``rest`` is the weight of a text from that shingle on.  Texts of weights v and w have in common
    at least ``least / (1 + least) * (v + w)``, so no shingle after which less is left can be the first.
    """
    shared = texts.sparkSession.sparkContext.broadcast((idf, holders(texts)))
    part = least / (1 + least) * SLACK

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, held = shared.value
        for batch in small_batches(batches, 200):
            found = []

            def rows() -> pa.RecordBatch:
                at, *columns = map(np.concatenate, zip(*found))
                found.clear()
                return pa.RecordBatch.from_arrays(
                    [*batch.select([0, 1, 2]).take(pa.array(at)).columns, *map(pa.array, columns)],
                    ["row", "team", "size", "key", "light", "mass", "rest"])

            for i, packed in enumerate(batch.column(3).to_pylist()):
                own, weight = weights(np.frombuffer(packed, np.uint32).astype(np.uint64) << np.uint64(32), idf)
                order = np.lexsort((own, held[own >> np.uint64(64 - COUNT_BITS)]))
                own, left = own[order], np.cumsum(weight[order][::-1], dtype=np.float64)[::-1]
                if not len(own):
                    continue
                whole = left[0]
                lowest, highest = (int(np.floor(np.log(x) / MASS_STEP)) for x in (least * whole * SLACK, whole))
                for kind in (None, *range(lowest, highest + 1)):
                    other = whole if kind is None else max(least * whole, np.exp(kind * MASS_STEP))
                    n = np.count_nonzero(left >= part * (whole + other))
                    salt = np.uint64((highest if kind is None else kind) + (1 << 32))
                    found.append((np.full(n, i), mixed(own[:n] * BASE + salt).view(np.int64), np.full(n, kind is None),
                                  np.full(n, whole), left[:n]))
                if sum(len(x[0]) for x in found) > MOST_KEYS:
                    yield rows()
            if found:
                yield rows()

    return texts.select("row", "team", "size", "shingles").mapInArrow(
        run, "row long, team long, size long, key long, light boolean, mass double, rest double")


def missing_links(texts: DataFrame, rows: DataFrame, found: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """All similar pairs (a, b) of the given ``rows`` of ``texts`` that the links ``found`` do not connect."""
    teams = saved(connected_components(found), "teams")
    sizes = teams.groupBy("component").agg(F.count("*").alias("size"))
    teams = teams.join(sizes, "component").withColumnRenamed("node", "row")
    left = saved(texts.select("row", "shingles").join(rows, "row").join(teams, "row", "left").select(
        "row", F.coalesce("component", "row").alias("team"), F.coalesce("size", F.lit(1)).alias("size"), "shingles"), "left-over")
    keys = saved(rare_keys(left, idf, least), "rare-keys")
    mixed_keys = keys.groupBy("key").agg(
        F.min("team").alias("low"), F.max("team").alias("high"), F.max("light").alias("lit"),
        F.max(F.struct("size", "team")).alias("main")).where("lit and low < high").select("key", F.col("main.team").alias("main"))
    # Of two texts that are not connected, one at least is outside the largest team of a key.
    keys = saved(keys.join(mixed_keys, "key").withColumn("outside", F.col("team") != F.col("main")).drop("main", "size"), "shared-keys")
    one, other = keys.where("light").alias("x"), keys.where("not light").alias("y")
    similar = (F.expr("x.key = y.key and x.team <> y.team and x.mass <= y.mass")
               & (F.least("x.rest", "y.rest") >= F.lit(least / (1 + least) * SLACK) * (F.col("x.mass") + F.col("y.mass"))))
    pairs = one.where("outside").join(other, similar).union(one.where("not outside").join(other.where("outside"), similar))
    pairs = pairs.select(F.greatest("x.row", "y.row").alias("a"), F.least("x.row", "y.row").alias("b")).distinct()
    return similarities(pairs, texts, idf).where(F.col("similarity") >= least).select("a", "b")


def links(texts: DataFrame, chosen: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """Pairs (a, b) of the ``chosen`` rows of ``texts`` that connect their groups.

    The two texts of a pair have a similarity of at least ``least``.
    """
    level = saved(texts.select("row", "mass", F.explode("bands").alias("key")).join(chosen, "row"), "buckets")
    # The text at the centre of a group agrees with most others; it makes the best pivot.
    crowd = level.join(level.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("row").agg(F.sum("n").alias("crowd"))
    level = saved(level.join(crowd, "row"), "buckets")
    sizes = level.groupBy("key").agg(F.count("*").alias("n"), F.max(F.struct("crowd", "row", "mass")).alias("pivot")).where("n > 1")
    sizes = saved(sizes.select("key", "n", F.col("pivot.row").alias("b"), F.col("pivot.mass").alias("mass_b")), "sizes")
    small = level.join(sizes.where(F.col("n") <= BLOCK).select("key"), "key")
    other = small.select("key", F.col("row").alias("b"), F.col("mass").alias("mass_b"))
    large = level.join(sizes.where(F.col("n") > BLOCK), "key").where("row <> b")
    near = F.least("mass", "mass_b") >= least * F.greatest("mass", "mass_b")  # else they can't be similar
    pairs = small.join(other, "key").where("row > b").where(near).select(F.col("row").alias("a"), "b").union(
        large.where(near).select(F.col("row").alias("a"), "b")).distinct()
    known = saved(similarities(pairs, texts, idf), "similarities")
    found = known.where(F.col("similarity") >= least).select("a", "b")

    # Distance from the pivot; where only the masses were compared, the least that it can be.
    apart = 1 - F.coalesce("similarity", F.least("mass", "mass_b") / F.greatest("mass", "mass_b"))
    placed = saved(large.join(known.withColumnRenamed("a", "row"), ["row", "b"], "left").select(
        "key", "row", apart.alias("apart"), (F.coalesce("similarity", F.lit(0.0)) < least).alias("open")), "placed")
    rest = placed.where("open").groupBy("key").agg(F.min("apart").alias("nearest"))
    rows = saved(placed.join(rest, "key").where(F.col("open") | (F.col("apart") >= F.col("nearest") - (1 - least)))
                 .select("row").distinct(), "open")
    return found if rows.isEmpty() else found.union(missing_links(texts, rows, found, idf, least))


def near_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Class of near-duplicates of every document: ``doc_id, class_id, kept``.

    Documents are in one class where a chain of links with a similarity of at least ``least``
    joins them; ``class_id`` is the largest ``doc_id`` of the class, and that document is kept.
    Texts with the same words, those without any included, are similar.  Null counts as empty, a
    null ``doc_id`` as the smallest; of repeated rows one is kept.
    """
    idf = inverse_frequencies(docs)
    rows = saved(sketches(docs, idf).withColumn("row", F.monotonically_increasing_id()), "sketches")
    texts = rows.groupBy("digest").agg(F.min("row").alias("first"))
    members = saved(rows.select("row", "doc_id", "digest").join(texts, "digest").drop("digest"), "members")
    alone = members.where("row = first").select("row")
    found = links(rows, alone, idf, least)
    classes = connected_components(found).withColumnRenamed("node", "first")
    placed = saved(members.join(classes, "first", "left").select(
        "doc_id", "row", F.coalesce("component", "first").alias("class")), "classes")
    kept = placed.groupBy("class").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n")).where("n > 1")
    # Large classes meet their kept document in several tasks; a document alone in its class needs none.
    kept = kept.select("class", "keep", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    found = placed.withColumn("share", (F.col("row") % SPREAD).cast("int")).join(kept, ["class", "share"], "left")
    return found.select("doc_id", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("class_id"),
                        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"))
