"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter to a packing, and there are at most ``capacity`` different ones, so the
problem is solved on a table of counts by length, whatever the number of documents:

1. Dominance (Martello and Toth): a document and one other are fixed as a sequence for good
   where no set of remaining documents could fill the first one's free room better.
2. What remains is placed by best fit, longest first, many equal sequences at a time.

The plan says which of the documents of a length, by rank, go into which sequences.  Ranks
come from counts per task and length, so no length's documents meet in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.bpe import CACHED_WORDS, small_batches, word_encoder
from dockflow.session import saved

Pattern = tuple[int, dict[int, int]]  # number of equal sequences, and documents of each length in one
PLAN = "length long, low long, high long, each long, first_sequence long, at long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0,
                 cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenise whole texts, end each with ``separator``, and cut those longer than ``capacity``.

    One row per piece: ``doc_id, piece, start, length, ids`` (little-endian uint32).  A null or
    empty text is a single separator.  Repeated rows give repeated pieces.  Each Python worker
    remembers up to ``cached_words`` words; where other work shares its memory, take fewer.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), separator.to_bytes(4, "little")
        encoder.most = cached_words
        for batch in small_batches(batches):
            row, piece, ids = [], [], []
            for n, text in enumerate(batch.column(1).to_pylist()):
                packed = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(packed), 4 * capacity)):
                    row.append(n)
                    piece.append(k)
                    ids.append(packed[at: at + 4 * capacity])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                pa.array([k * capacity for k in piece], pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    schema = (T.StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long")
              .add("length", "long").add("ids", "binary"))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def reachable(counts: dict[int, int], above: int, room: int) -> bool:
    """Whether some set of the remaining lengths adds up to more than ``above`` and at most ``room``."""
    sums, wanted = 1, (1 << room + 1) - (1 << above + 1)
    for length in sorted(n for n in counts if n <= room):
        left, step = min(counts[length], room // length), 1
        while left > 0:
            take = min(step, left)
            sums |= sums << take * length
            left, step = left - take, 2 * step
        if sums & wanted:
            return True
    return False


def fix_dominant(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Take out of ``counts`` the sequences that some best packing must contain an equal of."""
    fixed = []
    for long in sorted(counts, reverse=True):
        room = capacity - long
        while counts.get(long):
            others = [n for n in counts if n <= room and (n != long or counts[n] > 1)]
            if not others:
                fixed.append((counts.pop(long), {long: 1}))
                break
            best = max(others)
            if best < room:
                counts[long] -= 1
                better = reachable({n: k for n, k in counts.items() if k}, best, room)
                counts[long] += 1
                if better:
                    break
            times = counts[long] // 2 if best == long else min(counts[long], counts[best])
            fixed.append((times, {long: 2} if best == long else {long: 1, best: 1}))
            for n in (long, best):
                counts[n] -= times
                if not counts[n]:
                    del counts[n]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Place lengths in falling order, each into the fullest sequences that still have room."""
    open_: dict[int, list[Pattern]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, groups in open_.items() if groups and r >= length), default=None)
            times, held = open_[room].pop() if room is not None else (left, {})
            each = min((capacity if room is None else room) // length, left)
            room = capacity if room is None else room
            filled = min(times, left // each)
            if held and times > filled:
                open_[room].append((times - filled, held))
            open_[room - each * length].append((filled, {**held, length: each}))
            left -= filled * each
    return [group for groups in open_.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of documents by length and rank, with the sequences and places that they get."""
    counts = {n: k for n, k in counts.items() if k}
    patterns = fix_dominant(counts, capacity)
    patterns += best_fit(counts, capacity)
    used: dict[int, int] = defaultdict(int)
    plan, sequence = [], 0
    for times, held in patterns:
        at = 0
        for length, each in held.items():
            plan.append((length, used[length], used[length] + times * each, each, sequence, at))
            used[length] += times * each
            at += each * length
        sequence += times
    return plan


def numbered(pieces: DataFrame) -> DataFrame:
    """Add the task that read a row, and the row's number among those of its length there."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = defaultdict(int)
        task = TaskContext.get().partitionId()
        for batch in batches:
            nth = np.empty(batch.num_rows, np.int64)
            for i, length in enumerate(batch.column("length").to_pylist()):
                nth[i] = seen[length]
                seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(batch.num_rows, task, np.int64)), pa.array(nth)],
                [*batch.schema.names, "task", "nth"])

    schema = T.StructType(list(pieces.schema)).add("task", "long").add("nth", "long")
    return pieces.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row with a ``length`` of 1 to ``capacity`` a ``sequence_id`` and an ``offset``.

    Places in a sequence follow each other without a gap from 0.  All columns stay, so leave
    out long ones.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    rows = saved(numbered(saved(pieces, "pieces")), "numbered")
    by_task = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    by_length = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length at most
    plan = spark.createDataFrame(plan_sequences({r.length: r.n for r in by_length}, capacity), PLAN)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = rows.join(starts, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    index = F.col("rank") - F.col("low")
    return (
        ranked.join(F.broadcast(plan), (ranked.length == plan.length) & (F.col("rank") >= F.col("low"))
                    & (F.col("rank") < F.col("high")))
        .select(*(ranked[c] for c in pieces.columns),
                (F.col("first_sequence") + F.floor(index / F.col("each"))).alias("sequence_id"),
                (F.col("at") + index % F.col("each") * ranked.length).alias("offset")))
