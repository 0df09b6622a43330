"""Log probabilities of whole texts under a causal self-attention model over subword ids.

Words (ASCII letters in lower case) are split into byte-level subwords.  The first id of a word puts
the word in a class, and the probability of a word is that of its class in context times its share of
the class:

* shares come from counts of words over the whole training corpus, and for rare and unknown words from
  counts of which id follows which inside words;
* the context part is one causal attention head over the first ids of the preceding words, by class.
  It raises or lowers topics, which are groups of classes, against the classes' transition table, which
  is counted over the whole training corpus.  The weights of the attention start from a few texts; then
  groups of all training texts each go on from there, and the mean of what they learned counts.

Texts are scored in windows of twice ``STRIDE`` words that overlap by half: each word is scored once,
with at least ``STRIDE`` words before it where the text has them.

A unigram word model over the same corpus serves as the baseline.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.bpe import small_batches
from dockflow.session import saved

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = b"\n"  # no word holds white space, so a line break can stand for the end of a text
STRIDE, WIDTH, CLASSES, SINGLE = 32, 16, 256, 192
TOPICS = 32  # groups of classes that the attention tells apart
COMPANY = 64  # the commonest first ids, by which the company of the others is told
BEFORE = 1_000  # ids that are told apart as the one before in a word; the others count as one
TRUST = 3.0  # weight of an id's overall share against counts after a given id
CACHED_WORDS = 500_000
MARK = b"\xff" * 4  # ends a word's packed ids; no id comes near it
GROUP_WORDS = 500_000  # words of the texts that are learned from one after the other


def words_of(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, with A to Z in lower case, then the end mark."""
    return [*(text or "").encode().lower().split(), END]


class Subwords(dict):
    """Maps a word to its subword ids, packed as int32."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.coder = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = len(ranks) + 1
        self.starts = np.array([t[:1] == b" " for t in sorted(ranks, key=ranks.get)] + [True])
        self.end = np.int32(len(ranks)).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if word == END:
            return self.end
        packed = np.array(self.coder.encode_ordinary(" " + word.decode()), np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


@lru_cache(maxsize=1)
def subwords(path: str) -> Subwords:
    return Subwords(path)


@dataclass
class Shares:
    """Share of each word among the words of its class, which is that of its first id.

    A word's count is joined by what its ids make likely, weighted by the number of distinct words in
    the class: so a word that the corpus lacks has a share as well, and all shares add up to one.
    """

    kind: np.ndarray      # id -> class
    lead: np.ndarray      # id -> log share of its class's words that it starts
    mass: np.ndarray      # class -> words
    distinct: np.ndarray  # class -> distinct words, and one more
    group: np.ndarray     # id -> group as the id before
    whole: np.ndarray     # id -> share of what follows inside words; the last stands for a word's end
    pairs: np.ndarray     # sorted group * len(whole) + id, of the pairs that occur
    times: np.ndarray     # how often each of them does
    total: np.ndarray     # group -> how often any id follows

    def unseen(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """First id of each word, given as packed ids, and log of what its ids add to its count."""
        ids = np.frombuffer(b"".join(words), np.int32)
        ends = np.cumsum([len(w) // 4 for w in words])
        first = np.append(0, ends[:-1])
        after = np.append(ids[1:], 0)
        after[ends - 1] = len(self.whole) - 1
        group = self.group[ids]
        wanted = group * len(self.whole) + after
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        times = np.where(self.pairs[at] == wanted, self.times[at], 0)
        logs = np.log((times + TRUST * self.whole[after]) / (self.total[group] + TRUST))
        first_ids = ids[first]
        return first_ids, self.lead[first_ids] + np.add.reduceat(logs, first) + np.log(self.distinct[self.kind[first_ids]])

    def rest(self, first_ids: np.ndarray) -> np.ndarray:
        """Log of what a word's count and addition are divided by."""
        kind = self.kind[first_ids]
        return np.log(self.mass[kind] + self.distinct[kind])


DISTANCE = np.arange(STRIDE, 2 * STRIDE)[:, None] - np.arange(2 * STRIDE)  # from each later place of a window to all
LEARNED = ("query", "key", "value", "lift", "near")


@dataclass
class AttentionModel:
    """Tables of the context part, which gives the class of the next word."""

    step: np.ndarray      # (CLASSES + 1, CLASSES): log transition table; the last row starts a text
    topic: np.ndarray     # class -> topic
    query: np.ndarray     # (CLASSES + 1, WIDTH)
    key: np.ndarray
    value: np.ndarray
    lift: np.ndarray      # (WIDTH, TOPICS): what the context adds to the logs of a topic's classes
    near: np.ndarray      # bias of each distance, 0 to 2 * STRIDE - 1

    @property
    def out(self) -> np.ndarray:
        """What the context adds to the log of each class."""
        return self.lift[:, self.topic]

    @cached_property
    def base(self) -> np.ndarray:
        """Share of each topic after each class, without the context."""
        return (np.exp(self.step) @ (self.topic[:, None] == np.arange(TOPICS))).astype(np.float32)

    @cached_property
    def mask(self) -> np.ndarray:
        return attention_mask(self.query, self.key, self.near)

    def class_logs(self, seen: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Log probability of each wanted class in the later half of each window."""
        weight = (self.query[seen[:, STRIDE:]] / np.float32(np.sqrt(WIDTH))) @ self.key[seen].transpose(0, 2, 1)
        weight += self.mask
        np.exp(weight, out=weight)
        if not real.all():
            weight *= real[:, None, :]
        context = weight @ self.value[seen]
        context = (context / weight.sum(axis=2, keepdims=True)).reshape(-1, WIDTH)
        last, wanted_class = seen[:, STRIDE:].ravel(), wanted.ravel()
        lift = context @ self.lift
        picked = self.step[last, wanted_class] + lift[np.arange(len(lift)), self.topic[wanted_class]]
        np.exp(lift, out=lift)
        lift *= self.base[last]
        return (picked - np.log(lift.sum(axis=1))).reshape(wanted.shape)

    def logs(self, texts: list[np.ndarray], block: int = 64) -> np.ndarray:
        """Log probability of each text's classes."""
        seen, real, wanted, used = windows(texts)
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // STRIDE) for t in texts])
        total = np.zeros(len(texts))
        for at in range(0, len(seen), block):
            part = slice(at, at + block)
            logs = np.where(used[part], self.class_logs(seen[part], real[part], wanted[part]), 0)
            np.add.at(total, owner[part], logs.sum(axis=1, dtype=np.float64))
        return total

    def slopes(self, seen: np.ndarray, real: np.ndarray, wanted: np.ndarray, used: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss of the later halves of some windows, by table."""
        root = np.float32(np.sqrt(WIDTH))
        last, wanted, used = seen[:, STRIDE:], wanted.ravel(), used.ravel()
        q, k, v = self.query[last] / root, self.key[seen], self.value[seen]
        weight = q @ k.transpose(0, 2, 1)
        weight += attention_mask(self.query, self.key, self.near)
        np.exp(weight, out=weight)
        if not real.all():
            weight *= real[:, None, :]
        whole = weight.sum(axis=2, keepdims=True)
        context = weight @ v / whole
        flat = context.reshape(-1, WIDTH)
        error = flat @ self.lift
        np.exp(error, out=error)
        error *= self.base[last.ravel()]
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(wanted)), self.topic[wanted]] -= 1
        error *= (used / max(used.sum(), 1))[:, None].astype(np.float32)
        back = (error @ self.lift.T).reshape(context.shape) / whole
        pull = back @ v.transpose(0, 2, 1)
        pull -= (back * context).sum(axis=2, keepdims=True)
        pull *= weight
        return {"query": added_up(last, pull @ k / root), "key": added_up(seen, pull.transpose(0, 2, 1) @ q),
                "value": added_up(seen, weight.transpose(0, 2, 1) @ back), "lift": flat.T @ error,
                "near": np.bincount(np.maximum(DISTANCE, 0).ravel(), pull.sum(axis=0).ravel(), 2 * STRIDE)}


def attention_mask(query: np.ndarray, key: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Bias by distance, lowered so that no exponential can overflow; later ids are out of sight."""
    highest = (query @ key.T).max() / np.sqrt(WIDTH) + near.max()
    return np.where(DISTANCE >= 0, near[np.maximum(DISTANCE, 0)] + 40 - highest, -1e9).astype(np.float32)


def added_up(kinds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    places = (kinds.ravel()[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(places, rows.ravel(), (CLASSES + 1) * WIDTH).reshape(-1, WIDTH)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Cut class sequences into overlapping windows: preceding classes, wanted ones, and what is padding."""
    seen, wanted = [], []
    for kinds in texts:
        n = -(-len(kinds) // STRIDE) * STRIDE
        inputs = np.full(n + STRIDE, -1, np.int32)
        inputs[STRIDE] = CLASSES
        inputs[STRIDE + 1: STRIDE + len(kinds)] = kinds[:-1]
        target = np.full(n, -1, np.int32)
        target[:len(kinds)] = kinds
        seen.append(np.lib.stride_tricks.sliding_window_view(inputs, 2 * STRIDE)[::STRIDE])
        wanted.append(target.reshape(-1, STRIDE))
    seen, wanted = np.concatenate(seen), np.concatenate(wanted)
    return np.maximum(seen, 0), seen >= 0, np.maximum(wanted, 0), wanted >= 0


def class_ids(counts: np.ndarray, company: np.ndarray) -> np.ndarray:
    """One class for each of the commonest first ids; the others by the words that they follow."""
    order = np.argsort(-counts, kind="stable")
    kind = np.full(len(counts), CLASSES - 1, np.int32)
    kind[order[:SINGLE]] = np.arange(SINGLE)
    near = np.sqrt(company[order[SINGLE:]])
    length = np.linalg.norm(near, axis=1)
    known, near = order[SINGLE:][length > 0], (near[length > 0] / length[length > 0, None]).astype(np.float32)
    groups = CLASSES - SINGLE - 1
    if len(known) > groups:
        centre = near[np.linspace(0, len(known) - 1, groups).astype(int)]
        for _ in range(10):
            nearest = (near @ centre.T).argmax(axis=1)
            centre = np.array([near[nearest == g].sum(axis=0) if (nearest == g).any() else centre[g] for g in range(groups)])
            centre /= np.linalg.norm(centre, axis=1, keepdims=True)
        kind[known] = SINGLE + nearest
    return kind


def topics(step: np.ndarray) -> np.ndarray:
    """A topic for each class, by what it follows and what follows it."""
    after, mass = step[:CLASSES], step.sum(axis=0)
    near = np.sqrt(np.hstack([after / np.maximum(after.sum(axis=1, keepdims=True), 1), after.T / np.maximum(mass, 1)[:, None]]))
    centre = near[np.argsort(-mass, kind="stable")[:TOPICS]]
    for _ in range(20):
        nearest = (near @ centre.T / np.maximum(np.linalg.norm(centre, axis=1), 1e-9)).argmax(axis=1)
        share = (nearest == np.arange(TOPICS)[:, None]) * mass
        centre = np.where(share.any(axis=1)[:, None], share @ near, centre)
    return nearest


def fit(model: AttentionModel, texts: list[np.ndarray], rate: float, steps: int | None = None, batch: int = 48) -> AttentionModel:
    """Go on training the attention by Adam on windows of ``texts`` (classes): once over all, or for ``steps``."""
    if not texts:
        return model
    seen, real, wanted, used = windows(texts)
    random = np.random.default_rng(0)
    steps = steps or -(-len(seen) // batch)
    order = np.concatenate([random.permutation(len(seen)) for _ in range(-(-steps * batch // len(seen)))])
    first, second = ({n: np.zeros_like(getattr(model, n)) for n in LEARNED} for _ in range(2))
    for t in range(1, steps + 1):
        pick = order[(t - 1) * batch:t * batch]
        slope = model.slopes(seen[pick], real[pick], wanted[pick], used[pick])
        pace = rate * min(1, t / 50) * (1 - t / (steps + 1))
        for n in LEARNED:
            first[n] = 0.9 * first[n] + 0.1 * slope[n]
            second[n] = 0.99 * second[n] + 0.01 * slope[n] ** 2
            change = first[n] / (1 - 0.9 ** t) / (np.sqrt(second[n] / (1 - 0.99 ** t)) + 1e-8)
            setattr(model, n, (getattr(model, n) - pace * change).astype(np.float32))
    return model


def train(step: np.ndarray, texts: list[np.ndarray], steps: int = 800) -> AttentionModel:
    """A context part that starts from ``texts`` (classes); ``step`` counts what follows each class in the corpus."""
    random = np.random.default_rng(0)
    prior = (step.sum(axis=0) + 1) / (step.sum() + CLASSES)
    logs = np.log((step + 20 * prior) / (step.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
    table = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    model = AttentionModel(logs, topics(step), table(CLASSES + 1, WIDTH), table(CLASSES + 1, WIDTH),
                           table(CLASSES + 1, WIDTH), table(WIDTH, TOPICS) / 10, np.zeros(2 * STRIDE, np.float32))
    return fit(model, texts, 0.02, steps)


def train_on_all(model: AttentionModel, texts: DataFrame, kinds: np.ndarray, words: int) -> AttentionModel:
    """Go on from ``model`` over all ``texts`` (see :func:`coded`), which hold so many ``words``.

    Hashed groups of texts are learned from side by side, each once; every weight becomes the mean
    over the groups, by their words.
    """
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("codes", "ascending")])
        learned = [kinds[np.frombuffer(c, np.int32)] for c in group["codes"].to_pylist()]
        own = fit(replace(model), learned, 0.01)
        weights = np.concatenate([*(getattr(own, n).ravel() for n in LEARNED), [1]]) * sum(map(len, learned))
        return pa.table({"place": np.arange(len(weights)), "total": weights})

    found = (texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(words // GROUP_WORDS + 1)).alias("part"), "doc_id", "codes")
             .groupBy("part").applyInArrow(run, "place long, total double")
             .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow())
    total = np.asarray(found["total"])
    if len(total):
        ends = np.cumsum([getattr(model, n).size for n in LEARNED])
        for n, mean in zip(LEARNED, np.split(total[:-1] / total[-1], ends[:-1])):
            setattr(model, n, mean.reshape(getattr(model, n).shape).astype(np.float32))
    return model


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (end mark included) occurs in all ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
            if len(counts) > CACHED_WORDS:
                yield flush()
                counts.clear()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def coded(docs: DataFrame, training: Column, words: list[bytes], vocabulary: str) -> DataFrame:
    """Every text as int32 codes of its words, packed, and whether it is a ``training`` text.

    A word's code is its place in ``words``, or else its first subword id, counted on from there.  Words
    that are not among ``words`` are also given as such in ``rare``, each with a blank after it, and by
    their packed subword ids in ``rare_ids``, each with ``MARK`` after them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(words, range(len(words)))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, place = subwords(vocabulary), shared.value
        for batch in small_batches(batches):
            texts = [words_of(t) for t in batch.column(2).to_pylist()]
            flat = list(chain.from_iterable(texts))
            codes = np.fromiter(map(place.get, flat, repeat(-1)), np.int32, len(flat))
            missing = codes < 0
            rare = list(compress(flat, missing))
            ids = [coder[w] for w in rare]
            codes[missing] = np.frombuffer(b"".join([i[:4] for i in ids]), np.int32) + len(place)
            ends = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
            bounds = np.append(0, np.cumsum(missing))[ends].tolist()
            parts = [slice(*b) for b in zip(bounds, bounds[1:])]
            packed = codes.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([packed[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary()),
                pa.array([b"".join([w + b" " for w in rare[p]]) for p in parts], pa.binary()),
                pa.array([b"".join([i + MARK for i in ids[p]]) for p in parts], pa.binary())],
                ["doc_id", "learned", "codes", "rare", "rare_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("learned"), "text").mapInArrow(
        run, f"doc_id {kind}, learned boolean, codes binary, rare binary, rare_ids binary")


def follows(texts: DataFrame, end: int, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Count over all ``texts`` (see :func:`coded`) how often a word of one kind follows a word of another.

    ``before`` and ``after`` give the row and the column of a word by its code; words of row -1
    are left out as the word before.  A text's first word follows an end mark, whose code is ``end``.
    """
    shape = int(before.max()) + 1, int(after.max()) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        for batch in small_batches(batches):
            codes = np.frombuffer(b"".join([np.int32(end).tobytes(), *batch.column(0).to_pylist()]), np.int32)
            row = before[codes[:-1]].astype(np.int64)
            np.add.at(total, (row * shape[1] + after[codes[1:]])[row >= 0], 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    found = texts.select("codes").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(np.asarray(found["pair"]), np.asarray(found["n"]), shape[0] * shape[1]).reshape(shape)


def id_pairs(counts: DataFrame, vocabulary: str) -> DataFrame:
    """How often each subword id follows another inside a word, from word counts, and in how many words.

    -1 comes before a word's first id; the size of the vocabulary stands for a word's end.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords(vocabulary)
        end = np.int32(coder.size).tobytes()
        for batch in batches:
            words = [coder[w] + end for w in batch.column(0).to_pylist()]
            if words:
                times = np.repeat(np.asarray(batch.column(1)), [len(w) // 4 for w in words])
                flat = np.frombuffer(b"".join(words), np.int32).astype(np.int64)
                before = np.roll(flat, 1)
                before[before == coder.size] = -1
                pairs, at = np.unique((before + 1) * (coder.size + 1) + flat, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs // (coder.size + 1) - 1), pa.array(pairs % (coder.size + 1)),
                     pa.array(np.bincount(at, times).astype(np.int64)), pa.array(np.bincount(at))],
                    ["before", "id", "n", "words"])

    return (counts.mapInArrow(run, "before long, id long, n long, words long")
            .groupBy("before", "id").agg(F.sum("n").alias("n"), F.sum("words").alias("words")))


def corpus_shares(texts: DataFrame, end: int, first_ids: np.ndarray, counts: DataFrame, vocabulary: str) -> Shares:
    """Classes of words and the shares of words in them, over the whole corpus.

    ``first_ids`` gives the first id of a word by its code in ``texts`` (see :func:`coded`).
    """
    coder = subwords(vocabulary)
    pairs = saved(id_pairs(counts, vocabulary), "id-pairs")
    inside = F.col("before") >= 0

    def by_id(rows: DataFrame, key: str, size: int, n: str = "n") -> np.ndarray:
        found = rows.groupBy(key).agg(F.sum(n).alias("n")).toArrow()  # at most the vocabulary
        return np.bincount(np.asarray(found[key]), np.asarray(found["n"]), size)

    starts = by_id(pairs.where(~inside), "id", coder.size)
    distinct = by_id(pairs.where(~inside), "id", coder.size, "words")
    place = np.full(coder.size, -1)
    place[np.argsort(-starts, kind="stable")[:COMPANY]] = np.arange(COMPANY)
    kind = class_ids(starts, follows(texts, end, place[first_ids], first_ids).T)
    # Spelling is learned from distinct words: it serves for words that are rare or new.
    lead = np.where(coder.starts, distinct + 0.5, 0)
    lead = np.log(np.maximum(lead, 1e-9) / np.maximum(np.bincount(kind, lead, CLASSES), 1e-9)[kind])

    common = np.argsort(-by_id(pairs.where(inside), "before", coder.size, "words"), kind="stable")[:BEFORE]
    group = np.full(coder.size, BEFORE)
    group[common] = np.arange(BEFORE)
    own = F.when(F.col("before").isin(common.tolist()), F.col("before")).otherwise(-1)
    # At most BEFORE + 1 rows for each id of the vocabulary.
    after = pairs.where(inside).groupBy(own.alias("before"), "id").agg(F.sum("words").alias("n")).toArrow()
    before, ids, times = (np.asarray(after[c]) for c in ("before", "id", "n"))
    groups = np.where(before < 0, BEFORE, group[before])
    keys = groups * (coder.size + 1) + ids
    order = np.argsort(keys)
    whole = np.bincount(ids, times, coder.size + 1) + 0.5
    return Shares(kind, lead, np.bincount(kind, starts, CLASSES), np.bincount(kind, distinct, CLASSES) + 1, group,
                  whole / whole.sum(), np.append(keys[order], 1 << 62), np.append(times[order], 0),
                  np.bincount(groups, times, BEFORE + 1))


def score(docs: DataFrame, training: Column, vocabulary: str, start: int = 2_000, common: int = 200_000) -> DataFrame:
    """Score every text under a model of the rows where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; scores are log10.
    Null and empty texts consist of the end mark.  Words, their subwords and what follows what are
    counted over all training texts, and the attention learns from all of them too; its weights start
    from about ``start`` of them, drawn by a hash.  The ``common`` commonest words are looked up where a
    text is read, the others by a join.  Without training rows nothing is known, and the scores are those
    of even counts.
    """
    spark = docs.sparkSession
    counts = saved(word_counts(docs.where(training)), "word-counts")
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words"),
                       F.coalesce(F.max(F.when(F.col("word") == F.lit(END), F.col("n"))), F.lit(1)).alias("texts")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(common).toArrow()
    words, times = top["word"].to_pylist(), np.asarray(top["n"]).astype(np.float64)
    coder = subwords(vocabulary)
    ids = [coder[w] for w in words]
    # By code: the common words, then the others by their first ids.
    first_ids = np.append(np.array([np.frombuffer(i, np.int32)[0] for i in ids], np.int64), np.arange(coder.size))
    end = words.index(END) if END in words else len(first_ids) - 1

    texts = saved(coded(docs, training, words, vocabulary), "coded")
    learned = texts.where("learned")
    share = corpus_shares(learned, end, first_ids, counts, vocabulary)
    kinds = share.kind[first_ids]
    before = np.where(first_ids == coder.size - 1, CLASSES, kinds)  # the end mark comes before a text
    step = np.zeros((CLASSES + 1, CLASSES))
    found = follows(learned, end, before, kinds)
    step[:found.shape[0], :found.shape[1]] = found
    drawn = F.abs(F.xxhash64("doc_id") % 1_000_003) < 1_000_003 * start / whole.texts
    model = train(step, [kinds[np.frombuffer(r.codes, np.int32)]
                         for r in learned.where(drawn).select("doc_id", "codes").orderBy("doc_id", "codes").collect()])
    model = train_on_all(model, learned, kinds, whole.tokens)

    base = whole.tokens + 0.5 * (whole.words + 1)
    added = share.unseen(ids)[1] if ids else np.zeros(0)
    own = -share.rest(first_ids)
    own[:len(words)] += np.logaddexp(np.log(times), added)
    known = np.append(np.log10((times + 0.5) / base), np.zeros(coder.size))
    shared = spark.sparkContext.broadcast((model, share, kinds, known, own, len(words)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, share, kinds, known, own, n_common = shared.value
        for batch in small_batches(batches, 200):
            if not batch.num_rows:
                continue
            packed = batch.column(1).to_pylist()
            sizes = np.array([len(c) // 4 for c in packed])
            first = np.append(0, np.cumsum(sizes)[:-1])
            codes = np.frombuffer(b"".join(packed), np.int32)
            n_rare = np.add.reduceat(codes >= n_common, first, dtype=np.int64)
            rare, rare_ids = (b"".join(batch.column(c).to_pylist()).split(m)[:-1] for c, m in ((2, b" "), (3, MARK)))
            added = share.unseen(rare_ids)[1] if rare else np.zeros(0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes), pa.array(sizes - n_rare), pa.array(np.add.reduceat(known[codes], first)),
                pa.array((np.add.reduceat(own[codes], first) + model.logs(np.split(kinds[codes], first[1:]))) / np.log(10)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(rare, pa.binary()), pa.array(added, pa.float32())], ["word", "added"]))],
                ["doc_id", "n_tokens", "n_common", "common_score", "common_own", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(texts.select("doc_id", "codes", "rare", "rare_ids").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_common long, common_score double, common_own double, "
             "rare array<struct<word: binary, added: float>>").withColumn("row", F.monotonically_increasing_id()), "scored")
    own_log = F.when(F.col("n").isNull(), F.col("added") / F.lit(np.log(10))).otherwise(F.log10(F.col("n") + F.exp("added")))
    rare = (scored.select("row", F.inline("rare")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(own_log).alias("rare_own"), F.sum(
                F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(base))).alias("rare_score")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(whole.tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("common_own") + F.coalesce("rare_own", F.lit(0.0))).alias("score"))
