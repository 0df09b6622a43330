"""Licences named or quoted in texts, by likeness to licence templates.

Sentences, lines, paragraphs and the whole text are normalised to lower-case words and compared to
templates by the Dice coefficient over their sets of word bigrams.  Two sets of sizes a and b reach at
most 2 min(a, b) / (a + b), so only templates of nearly the same size are compared.  Notices of
different licences are often alike but for the name, so a region must also hold the template's phrases.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockflow.llm.bpe import small_batches

#: Names that short notices use.
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPL, version 2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPL, version 3", "GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["the 2-Clause BSD License", "the BSD 2-Clause License"],
    "BSD-3-Clause": ["the 3-Clause BSD License", "the BSD 3-Clause License", "the BSD License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero License"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"a Creative Commons {words} 4.0 International License"] for kind, words in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}
NOTICES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under {}.",
           *(f"{start} {verb} under {{}}{end}" for start in ("This project is", "This software is", "It is") for verb in (
               "licensed", "released", "distributed") for end in (".", " - see the LICENSE file for details.")),
           "This project is licensed under the terms of {}.", "This software is licensed under the terms of {}."]
WORD = re.compile(r"[^\W_]+")
SENTENCE_END = re.compile(r"(?<=[.!?]) +(?=[A-Z])")
PARAGRAPH_END = re.compile(r"\n[ \t\r]*\n")
LINE_BREAK = re.compile(r"[ \t\r]*\n[ \t>#*/;%-]*")  # with the marks that start a line of a comment or quotation


def templates() -> list[tuple[str, ...]]:
    """(licence, text, phrases...) of the templates that come with this module.

    A part that two licences share is named after both, the one with more conditions first.
    """
    source = resources.files(__package__).joinpath("license_templates.txt").read_text(encoding="utf-8")
    long = []
    for part in source.split("== ")[1:]:
        head, text = part.split("\n", 1)
        name, *phrases = head.split(" | ")
        long.append((name, text, *phrases))
    parts = [(name, piece, *phrases) for name, text, *phrases in long
             for piece in text.split("\n\n") if len(text.split("\n\n")) > 1]
    return long + parts + [(licence, notice.format(name), re.sub("^(the|a) ", "", name)) for licence, names in NAMES.items()
                           for name in names for notice in NOTICES]


def spaced(words: list[str]) -> str:
    return f" {' '.join(words)} "


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def bigrams(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(words, words[1:]))


class Scanner:
    """Templates ordered by size, and words of which every likeness must hold one."""

    def __init__(self, known: list[tuple[str, ...]], least: float = 0.8):
        self.least = least
        sets = {(name, bigrams(words_of(text)), tuple(spaced(words_of(p)) for p in phrases)) for name, text, *phrases in known}
        self.known = sorted(((len(b), name, b, phrases) for name, b, phrases in sets if b), key=lambda x: x[:2])
        self.sizes = [size for size, *_ in self.known]
        self.needed: set[str] = set()
        for size, _, pairs, _ in self.known:
            # A likeness shares at least least / (2 - least) of the template's bigrams.
            open_ = {p for p in pairs if not self.needed & set(p)}
            while len(open_) >= size * least / (2 - least):
                word = max((w for p in open_ for w in p), key=lambda w: (len(w), w))
                self.needed.add(word)
                open_ = {p for p in open_ if word not in p}

    def best(self, region: str) -> tuple[float, str] | None:
        """The likest template of a region, if its Dice coefficient is at least ``least``."""
        words = words_of(region)
        if self.needed.isdisjoint(words):
            return None
        found, whole = bigrams(words), spaced(words)
        bound = self.least / (2 - self.least)
        near = self.known[bisect_left(self.sizes, len(found) * bound):bisect_right(self.sizes, len(found) / bound)]
        likest = max(((2 * len(found & pairs) / (len(found) + size), name) for size, name, pairs, phrases in near
                      if all(p in whole for p in phrases)), default=(0, ""))
        return likest if likest[0] >= self.least else None

    def scan(self, text: str | None) -> dict[str, float]:
        """Licences found in a text, each with its highest coefficient."""
        if not text or self.needed.isdisjoint(words_of(text)):
            return {}
        lines = text.split("\n")
        paragraphs = PARAGRAPH_END.split(text)
        unwrapped = (LINE_BREAK.sub(" ", p) for p in paragraphs)
        regions = {text, *lines, *paragraphs, *(s for part in (*lines, *unwrapped) for s in SENTENCE_END.split(part))}
        found: dict[str, float] = {}
        for region in regions:
            likest = self.best(region)
            if likest:
                found[likest[1]] = max(found.get(likest[1], 0), likest[0])
        for name in [n for n in found if "/" in n]:
            fuller, plain = name.split("/")
            own = fuller if fuller in found else plain
            found[own] = max(found.get(own, 0), found.pop(name))
        return found


def scan_licenses(docs: DataFrame, known: list[tuple[str, ...]] | None = None, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``licenses``, an array of (license, dice) in order of name, for every row.

    Null, empty and other texts without a licence get an empty array; repeated rows stay repeated.
    """
    scanner = Scanner(known or templates(), least)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [[{"license": n, "dice": d} for n, d in sorted(scanner.scan(t).items())]
                     for t in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "licenses"])

    match = T.StructType().add("license", "string").add("dice", "double")
    return docs.select("doc_id", "text").mapInArrow(
        run, T.StructType([docs.schema["doc_id"]]).add("licenses", T.ArrayType(match)))
