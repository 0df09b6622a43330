"""Byte-pair encoding and decoding of whole document texts.

Each short word is merged over two contiguous lists: its current parts and the rank of every
adjacent pair.  The lowest rank is found by scanning, the boundary between its two parts is
deleted, and only the two neighbouring ranks are looked up again.  Words repeat, so every
Python worker keeps a bounded cache of encoded words.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind (lower case, white space
dropped, ``</w>`` on a word's last part).  Its path must be readable on every executor.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
ODD_SPACE = re.compile("[\x1c-\x1f]")  # str.split() parts words here, the tokenizer does not
CACHED_WORDS = 1_200_000
SCAN_LIMIT = 200
NO_RANK = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a chunk of text without white space to its ids, packed as little-endian uint32."""

    def __init__(self, path: str):
        super().__init__()
        self.most = CACHED_WORDS
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks.setdefault(vocab[left] << 20 | vocab[right], rank)
            self.merged.append(vocab[left + right])
        self.pieces: dict[str, Sequence[int]] = {}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        ids = {**vocab, **self.special}
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for part in self.special_at.split(chunk) if "<|" in chunk else (chunk,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii():
                # One letter at a time: a final sigma is not treated apart.
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            else:
                part = part.lower()
            for piece in (part,) if part.isalpha() else PIECES.findall(part):
                known = self.pieces.get(piece)
                if known is None:
                    known = self.merge(piece.encode())
                    if len(piece) <= 64:
                        self.pieces[piece] = known
                ids += known
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= 64:
            if len(self) >= self.most:
                self.clear()
                self.pieces.clear()
            self[chunk] = packed
        return packed

    def merge(self, word: bytes) -> Sequence[int]:
        """Ids of one word: merge the adjacent pair of lowest rank, leftmost first, until none has one."""
        ids = [self.inner[b] for b in word]
        ids[-1] = self.last[word[-1]]
        if len(ids) > SCAN_LIMIT:
            return self.merge_long(ids)
        rank = self.ranks.get
        ranks = [rank(a << 20 | b, NO_RANK) for a, b in zip(ids, ids[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            i = ranks.index(lowest)
            ids[i] = self.merged[lowest]
            del ids[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(ids[i] << 20 | ids[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = rank(ids[i - 1] << 20 | ids[i], NO_RANK)
        return tuple(ids)

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for a very long word, with a heap so that the cost stays near linear."""
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                a, b = ids[i], ids[after[i]]
                r = self.ranks.get(a << 20 | b)
                if r is not None:
                    heapq.heappush(heap, (r, i, a, b))

        for i in range(n):
            offer(i)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j] = self.merged[r], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            after[j] = -1
            offer(i)
            offer(before[i])
        return [i for i in ids if i >= 0]

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; null counts as empty."""
        if not text:
            return b""
        chunks = re.split("[ \t-\r]+", text) if ODD_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids, word-end marks included, with one space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a vocabulary file."""
    return WordEncoder(path)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of few rows, so that what is built for a batch of long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (BINARY, little-endian uint32) and ``decoded`` (the ids turned back to text).

    Null and empty texts get empty ``ids`` and ``decoded``; repeated rows stay repeated; an
    empty table stays empty.  Other columns are dropped except ``doc_id``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in small_batches(batches):
            ids = [encoder.encode(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()),
                 pa.array([encoder.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    schema = T.StructType([docs.schema["doc_id"]]).add("ids", "binary").add("decoded", "string")
    return docs.select("doc_id", F.col(text)).mapInArrow(run, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of each document."""
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
