"""Collocations: phrases of several words that occur together more often than their parts suggest.

Words, and then phrases of growing length, are counted over all texts.  A phrase of ``m`` words is a
pair: the phrase of its first ``m - 1`` words and its last word.  Both are ranked by frequency, and
pairs are counted in tiles of the plane of ranks:

* the tiles of the most frequent pairs are dense arrays, addressed by both ranks and counted with
  ``bincount``;
* all other pairs are sorted and counted as runs of equal coordinates.

Frequent pairs are ranked anew and become the first parts of longer phrases.  Only positions where
both the phrase before the last word and the one after the first word may be frequent are counted.
A bit table of fixed size says so; it lets some rare ones pass, which their counts then remove.

Words and phrases are told apart by 62-bit codes.  Among a million frequent phrases, the chance that
any two share a code is about 1 in 9 million.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.bpe import small_batches
from dockflow.llm.near_dedup import mixed
from dockflow.session import saved

TILE, TILES = 512, 4  # ranks on a tile's side; tiles on each side of the plane that may be dense
FILTER_BITS, PART_BITS = 24, 4  # pairs with one frequent first part are dealt over 2 ** PART_BITS partitions
MOST_WORDS, MOST_PAIRS = 300_000, 1 << 21  # what a task holds before it passes counts on
SHARES, LONGEST_ROW = 64, 256
CODE = np.uint64((1 << 62) - 1)
CUT = b"\xff"  # never part of UTF-8
PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", CUT * 10)
#: Number of each dense tile by its place, or -1.  Frequencies fall with the rank, so these lie near the origin.
DENSE = np.full((TILES, TILES), -1)
_dense = [(i, j) for i in range(TILES) for j in range(TILES) if (i + 1) * (j + 1) <= TILES]
DENSE[tuple(np.transpose(_dense))] = range(len(_dense))


def words(text: bytes) -> list[bytes]:
    """Lower-case words of a text, with ``CUT`` where a piece ends."""
    return text.translate(PIECES).replace(CUT, b" \xff ").lower().split() + [CUT]


def by_language(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.encode("text", "UTF-8").alias("text")).where("text is not null")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and its number of occurrences ``n``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                del counts[CUT]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                     pa.array(list(counts.values()), pa.int64())], ["lang", "phrase", "n"])
            found.clear()

        for batch in small_batches(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found[lang].update(words(text))
            if sum(map(len, found.values())) > MOST_WORDS:
                yield from rows()
        yield from rows()

    counts = by_language(docs).mapInArrow(run, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def word_code(lang: str, word: bytes) -> int:
    return max(xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(lang)) & int(CODE), 1)


def joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Codes of phrases from the codes of their first words and of their last word; 0 where one is missing."""
    code = mixed(first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.view(np.uint64)) & CODE
    return np.where((first != 0) & (last != 0), np.maximum(code.view(np.int64), 1), 0)


class Frequent:
    """What tasks need to know of the frequent words or phrases, in tables of fixed size."""

    def __init__(self, counts: DataFrame):
        slot = F.col("code") % (1 << FILTER_BITS)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
        found = counts.groupBy((slot / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
        self.bits[np.asarray(found["at"])] = np.asarray(found["bits"])
        top = counts.orderBy(F.desc("n"), "code").select("code").limit(TILE * TILES).toArrow()
        codes = np.asarray(top["code"], np.int64)[::-1]
        # The more frequent of two codes with one place in the table keeps it; the other is counted sparsely.
        self.owner, self.rank = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.owner[codes & 0xFFFF], self.rank[codes & 0xFFFF] = codes, np.arange(len(codes))[::-1]
        self.codes = codes[::-1]

    def __contains__(self, code: int) -> bool:
        slot = code & (1 << FILTER_BITS) - 1
        return int(self.bits[slot >> 6]) >> (slot & 63) & 1 == 1

    def may_hold(self, codes: np.ndarray) -> np.ndarray:
        slot = codes & (1 << FILTER_BITS) - 1
        return (codes != 0) & (self.bits[slot >> 6] >> (slot & 63) & 1 == 1)

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Rank of each code by frequency, or one beyond all dense tiles."""
        place = codes & 0xFFFF
        return np.where(self.owner[place] == codes, self.rank[place], TILE * TILES)


def coded_texts(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """Every text as the codes of its words, with 0 for rare words and where a piece ends."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    class Codes(dict):
        def __init__(self, lang: str):
            self.lang = lang
            self[CUT] = 0

        def __missing__(self, word: bytes) -> int:
            code = word_code(self.lang, word)
            self[word] = code = code if code in shared.value else 0
            return code

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in small_batches(batches):
            if sum(map(len, known.values())) > MOST_WORDS:
                known = {}
            out = []
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                codes = known.get(lang) or known.setdefault(lang, Codes(lang))
                out.append(np.array([codes[word] for word in words(text)], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64()))], ["codes"])

    return by_language(docs).mapInArrow(run, "codes array<long>")


def pair_counts(texts: DataFrame, length: int, single: Frequent, shorter: Frequent) -> DataFrame:
    """Occurrences ``n`` of phrases of ``length`` words, by the codes of their ``first`` words and their ``last`` one."""
    shared = texts.sparkSession.sparkContext.broadcast((single, shorter))

    def changes(*columns: np.ndarray) -> np.ndarray:
        """Where sorted rows differ from the row before."""
        same = np.all([x[1:] == x[:-1] for x in columns], axis=0)
        return np.flatnonzero(np.r_[True, ~same][:len(columns[0])])

    def rows(first: np.ndarray, last: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """Equal pairs as one, and those with one first part as few rows: they take half the room."""
        order = np.argsort(first >> 31 << 31 | last >> 31)  # half of each code is enough to bring equal pairs together
        first, last, n = first[order], last[order], n[order]
        edge = changes(first, last)
        first, last, n = first[edge], last[edge], np.add.reduceat(n, edge) if len(edge) else n
        part = np.where(shared.value[1].ranks(first) < TILE * TILES, last >> 62 - PART_BITS, 0)
        edge = np.union1d(changes(first, part), np.arange(0, len(first), LONGEST_ROW))
        steps = pa.array(np.append(edge, len(first)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(first[edge]), pa.array(part[edge]), *(pa.ListArray.from_arrays(steps, pa.array(x)) for x in (last, n))],
            ["first", "part", "last", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, shorter = shared.value
        tiles, found, held = np.zeros(len(_dense) * TILE * TILE, np.int64), [], 0

        def count() -> pa.RecordBatch:
            first, last = map(np.concatenate, zip(*found))
            found.clear()
            x, y = shorter.ranks(first), single.ranks(last)
            near = np.maximum(x, y) < TILE * TILES
            tile = np.where(near, DENSE[x // TILE % TILES, y // TILE % TILES], -1)
            dense = tile >= 0
            address = (tile[dense] * TILE + x[dense] % TILE) * TILE + y[dense] % TILE
            tiles[:] += np.bincount(address, minlength=len(tiles))
            return rows(first[~dense], last[~dense], np.ones(np.count_nonzero(~dense), np.int64))

        for batch in small_batches(batches, 100):
            word = batch.column(0).flatten().to_numpy()
            phrase = word
            for i in range(1, length - 1):
                phrase = joined(phrase[:-1], word[i:])
            good = shorter.may_hold(phrase)
            at = np.flatnonzero(good[:-1] & good[1:])
            found.append((phrase[at], word[at + length - 1]))
            held += len(at)
            if held >= MOST_PAIRS:
                yield count()
                held = 0
        if found:
            yield count()
        at = np.flatnonzero(tiles)
        i, j = np.array(_dense)[at // (TILE * TILE)].T
        yield rows(shorter.codes[i * TILE + at // TILE % TILE], single.codes[j * TILE + at % TILE], tiles[at])

    packed = texts.mapInArrow(run, "first long, part long, last array<long>, n array<long>").repartition("first", "part")
    pairs = packed.select("first", "part", F.inline(F.arrays_zip("last", "n")))
    return pairs.groupBy("first", "part", "last").agg(F.sum("n").alias("n")).drop("part")


@F.pandas_udf(T.LongType())
def single_code(lang: pd.Series, word: pd.Series) -> pd.Series:
    return pd.Series([word_code(of, w.encode()) for of, w in zip(lang, word)], dtype="int64")


@F.pandas_udf(T.LongType())
def pair_code(first: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series(joined(first.to_numpy(np.int64), last.to_numpy(np.int64)))


def frequent_phrases(docs: DataFrame, counts: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and of occurrences ``n``, for all that occur ``least`` times."""
    single = saved(counts.where(F.col("n") >= least).withColumn("code", single_code("lang", "phrase")), "frequent-words")
    known = frequent = Frequent(single)
    texts = saved(coded_texts(docs, frequent), "coded-texts")
    parts, shorter = [single.withColumn("words", F.lit(1))], single
    last_word = single.select(F.col("code").alias("last"), F.col("phrase").alias("word"))
    for length in range(2, longest + 1):
        found = pair_counts(texts, length, frequent, known).where(F.col("n") >= least)
        before = shorter.select(F.col("code").alias("first"), "lang", F.col("phrase").alias("start"))
        found = saved(found, "frequent-pairs").join(before, "first").join(last_word, "last")
        shorter = saved(found.select("lang", F.concat_ws(" ", "start", "word").alias("phrase"), "n",
                                     pair_code("first", "last").alias("code")), "frequent-phrases")
        parts.append(shorter.withColumn("words", F.lit(length)))
        known = Frequent(shorter)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop("code")


def collocations(docs: DataFrame, most: int = 2000, longest: int = 5, least: int = 100) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and into words at spaces
    and tabs.  ``n`` counts the language's words, ``a`` the phrase.  Each cut of a phrase into two parts
    with ``l`` and ``r`` occurrences gives the score ``1000 * a * n / (l * r)``, rounded down; the lowest
    counts, ties to the first cut.  Phrases of 2 to ``longest`` words with at least ``least`` occurrences
    are ranked, without those that never occur outside one longer phrase.  A null ``lang`` counts as
    ``und``, a null text as empty; an empty table gives an empty result, and other columns are ignored.
    """
    counts = saved(word_counts(docs), "word-counts")
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = saved(frequent_phrases(docs, counts, longest, least), "phrases")
    candidates = phrases.where("words > 1")
    piece = lambda start, size: F.array_join(F.slice("all", start, size), " ")
    parts = candidates.withColumn("all", F.split("phrase", " "))
    inner = parts.where("words > 2").select("lang", "n", F.explode(F.array(
        piece(F.lit(1), F.col("words") - 1), piece(F.lit(2), F.col("words") - 1))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = candidates.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < n").drop("longer")
    cuts = alone.withColumn("all", F.split("phrase", " ")).select(
        "lang", "phrase", "n", "words", "all", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", F.col("n").alias("a"), "k", piece(F.lit(1), F.col("k")).alias("left"),
        piece(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    count_of = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .join(total.withColumnRenamed("total", "n"), "lang")
              .withColumn("above", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("below", exact("l") * exact("r"))
              .withColumn("score", F.expr("above div below")))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share of a language are found first, so no task ranks all of its phrases.
    among = Window.partitionBy("lang", "share").orderBy(*best)
    shares = lowest.select("lang", "phrase", "cut.*").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    top = shares.withColumn("place", F.row_number().over(among)).where(F.col("place") <= most)
    return (top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
