"""Training-data operators against plain re-statements, on small tables with odd rows."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dockflow.llm import (bpe, exact_dedup, language_model, license_scan, main_text, near_dedup, packing,
                          quality_model, quality_rules, sharding, stages)
from dockflow.session import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long"
WORDS = "the river runs past an old mill where people grind corn and bake bread for towns along its banks".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.choice('abcdefgh')}{pick.choice('klmno')}" for _ in range(n)) + "."


def odd_rows():
    """Made-up texts: null, empty, copies, repeated rows, null ids, one long word and one long text."""
    texts = [None, "", " \n\t", prose(1, 80), prose(1, 80), prose(2, 90), prose(2, 90) + " More.", "x" * 5000,
             prose(3, 9000), "Straße 'S it's ΑΣ\x1c!\x85 <|endoftext|> é\n日本語 🙂", "one two three"]
    rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, 0, 5) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "one two three", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return saved(spark.createDataFrame(odd_rows(), SCHEMA), "odd-docs")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_match_the_tokenizer(docs, none, vocabulary):
    own = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for i, text, *_ in odd_rows():
        ids = own.encode(text or "", add_special_tokens=False).ids
        expected[i, np.array(ids, "<u4").tobytes(), own.decode(ids, skip_special_tokens=False)] += 1
    rows = bpe.encode_documents(docs, vocabulary).collect()
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in rows) == expected
    assert bpe.encode_documents(none, vocabulary).count() == 0


def fewest(items, capacity):
    """Fewest sequences for a few lengths, by trying all placements."""
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + items[i] <= capacity:
                place(i + 1, [*bins[:b], bins[b] + items[i], *bins[b + 1:]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_fixed_sequences_leave_the_fewest_possible():
    pick = random.Random(4)
    for _ in range(60):
        capacity = pick.choice([10, 17])
        items = [pick.randint(1, capacity) for _ in range(pick.randint(1, 7))]
        counts = dict(Counter(items))
        fixed = packing.fix_dominant(counts, capacity)
        rest = [n for n, k in counts.items() for _ in range(k)]
        assert sum(times for times, _ in fixed) + fewest(rest, capacity) == fewest(items, capacity)


def test_packed_pieces_hold_every_token_once(docs, none, vocabulary):
    pieces = saved(packing.token_pieces(docs, vocabulary, 256), "test-pieces")
    packed = packing.pack(pieces.drop("ids"), 256).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(packing.token_pieces(none, vocabulary).drop("ids")).count() == 0


def test_exact_groups(docs, none):
    rows = exact_dedup.exact_groups(docs.select("doc_id", "text")).collect()
    groups = defaultdict(list)
    for i, text, *_ in odd_rows():
        groups[text or ""].append(i)
    expected = Counter((i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    assert exact_dedup.exact_groups(none.select("doc_id", "text")).count() == 0


def test_chunks_follow_content():
    text = prose(9, 4000).encode()
    cut = exact_dedup.chunks(text)
    assert b"".join(cut) == text and len(cut) > 5
    assert set(exact_dedup.chunks(b"new start " + text)[-3:]) <= set(cut)


def test_shards_are_nearly_equal(spark, docs, none):
    sizes = [(i, 1000 + i % 7, 5 if i % 3 else i) for i in range(900)] + [(None, 40, 5)]
    table = spark.createDataFrame(sizes, "doc_id long, size long, key long")
    rows = sharding.shard_by_size(table, 7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert len(rows) == 901 and set(shards) == set(range(7))
    totals = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(totals) - min(totals) <= 2 * 1006
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert sharding.shard_by_size(none.select(F.col("doc_id"), F.lit(1).alias("size"), sharding.text_key().alias("key")), 3).count() == 0


def test_quality_measures(docs, none):
    import re
    measured = saved(quality_rules.measures(docs.select("doc_id", "lang", "source", "text")), "test-measures")
    for r in measured.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    kept = {(r.doc_id, r.kept) for r in quality_rules.judge(measured).collect()}
    assert {(3, True), (5, True), (0, False), (7, False)} <= kept
    assert quality_rules.judge(saved(quality_rules.measures(none), "none")).count() == 0


def test_quality_model_tells_held_out_texts_apart(spark, docs, none):
    rows = [(i, prose(i, 60) if i % 2 else " | ".join(prose(i, 40).split()), None, None, None, None) for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = table.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = quality_model.fit(table, labels.where("doc_id < 300"))
    scored = quality_model.score(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in scored) >= 98
    assert all(0 <= r.score <= 1 for r in quality_model.score(docs, model).collect())
    assert quality_model.score(none, quality_model.fit(none, labels)).count() == 0


def test_near_groups(spark, docs, none):
    words = prose(20, 400).split()
    near = [(100 + i, " ".join(words[:i * 9] + ["changed"] + words[i * 9 + 1:]), None, None, None, None) for i in range(30)]
    half = [(200, " ".join(words[:150]) + " " + prose(21, 250), None, None, None, None)]
    rows = near_dedup.near_groups(docs.union(spark.createDataFrame(near + half, SCHEMA))).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert {classes[i] for i in range(100, 130)} == {129} and classes[200] == 200
    assert classes[5] == classes[6] == 6 and classes[0] == classes[2] == 2 and classes[7] == 7
    assert sum(r.kept for r in rows) == len(set(classes.values())) and len(rows) == len(odd_rows()) + 31
    assert near_dedup.near_groups(none).count() == 0


def test_near_copies_in_a_family_with_a_common_passage(spark):
    passage, texts = prose(30, 150), []
    for i in range(3000):
        own = prose(1000 + i, 30).split()
        texts.append((2 * i, f"{passage} {' '.join(own)}"))
        if i < 200:  # a near copy, which differs in the part that the family does not share
            own[4] = own[12] = own[20] = "changed"
            texts.append((2 * i + 1, f"{passage} {' '.join(own)}"))
    rows = near_dedup.near_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i | 1 if i < 400 else i for i, _ in texts}


def test_language_model(docs, none):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = language_model.score(docs, F.coalesce("doc_id", F.lit(0)) != 5, vocabulary, common=20).collect()
    learned = Counter(w for i, t, *_ in odd_rows() if i != 5 for w in language_model.words_of(t))
    tokens, distinct = sum(learned.values()), len(learned)
    expected = Counter()
    for i, text, *_ in odd_rows():
        words = language_model.words_of(text)
        base = sum(math.log10((learned[w] + 0.5) / (tokens + 0.5 * (distinct + 1))) for w in words)
        expected[i, len(words), sum(learned[w] > 0 for w in words), tokens, round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert language_model.score(none, F.lit(True), vocabulary).count() == 0


def test_shares_of_all_words_of_a_class_add_up_to_one():
    # Ids 0 and 3 start words, 1 and 2 continue them, 4 is a word's end; longer words share what is left.
    whole, times = np.array([0, .25, .25, 0, .5]), np.array([4, 1, 3, 2, 0.0])
    share = language_model.Shares(np.array([0, 1, 1, 0]), np.log([.25, 1e-9, 1e-9, .75]), np.array([10, 0]), np.array([3, 1]),
                                  np.array([0, 1, 1, 0]), whole, np.array([1, 4, 6, 9, 1 << 62]), times, np.array([5, 5]))
    words = [np.array((i, *rest), np.int32).tobytes() for i in (0, 3) for n in range(9) for rest in product((1, 2), repeat=n)]
    first_ids, added = share.unseen(words)
    counted = np.zeros(len(words))
    counted[[0, 5]] = 6, 4
    total = (np.exp(np.logaddexp(np.log(np.maximum(counted, 1e-300)), added) - share.rest(first_ids))).sum()
    assert 0.97 < total < 1


def test_each_word_is_scored_once_with_what_comes_before():
    random = np.random.default_rng(3)
    texts = [random.integers(0, language_model.CLASSES, n).astype(np.int32) for n in (1, 31, 32, 33, 150)]
    step = random.integers(0, 9, (language_model.CLASSES + 1, language_model.CLASSES)).astype(float)
    model, half = language_model.train(step, texts, steps=30), language_model.STRIDE
    for text, found in zip(texts, model.logs(texts)):
        seen, total = np.append(language_model.CLASSES, text), 0.0
        for i, wanted in enumerate(text):
            past = np.arange(max(0, i // half * half - half), i + 1)
            weight = model.key[seen[past]] @ model.query[seen[i]] / np.sqrt(language_model.WIDTH) + model.near[i - past]
            weight = np.exp(weight - weight.max())
            scores = model.step[seen[i]] + weight / weight.sum() @ model.value[seen[past]] @ model.out
            total += scores[wanted] - np.log(np.exp(scores).sum())
        assert found == pytest.approx(total, rel=1e-4)


def test_context_beats_word_counts_on_texts_that_were_not_learned(spark):
    random = np.random.default_rng(5)
    topics = [[f"{a}{b}" for a in stems for b in ("ing", "ed", "er", "s")]
              for stems in (("walk", "talk", "play"), ("bank", "lend", "trad"), ("cook", "bak", "fry"))]
    texts = [(i, " ".join(random.choice(topics[i % 3], 60))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held = language_model.score(docs, F.col("doc_id") % 5 != 1, vocabulary, common=10).where("doc_id % 5 = 1").collect()
    assert len(held) == 120 and all(r.score > r.base_score + 10 for r in held)


def test_attention_learns_from_all_training_texts(spark):
    # Every other word is the same, so only words further back tell a text's topic.  No text is drawn for the start.
    random = np.random.default_rng(6)
    topics = np.array("walk talk play jump bank lend sell earn cook bake fry boil".split()).reshape(3, 4)
    texts = [(i, " ".join(f"the {w}" for w in random.choice(topics[i % 3], 30))) for i in range(6000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held = language_model.score(docs, F.col("doc_id") % 5 != 1, vocabulary, start=0).where("doc_id % 5 = 1").collect()
    without_context = -30 * math.log10(12)
    assert len(held) == 1200 and sum(r.score for r in held) / len(held) > without_context + 5


def test_licenses(spark, none):
    mit = dict(license_scan.templates()[:1])["MIT"]
    texts = [None, "", "A story.\nLicensed under CC BY-NC 4.0.\nThe end.", mit, "He had a license to drive."]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: {x.license for x in r.licenses} for r in rows}
    assert found == {0: set(), 1: set(), 2: {"CC-BY-NC-4.0"}, 3: {"MIT"}, 4: set()}
    assert license_scan.scan_licenses(none).count() == 0


def test_licenses_are_told_from_their_relatives():
    scanner = license_scan.Scanner(license_scan.templates())
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as "
           "published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    known = {name: text for name, text, *_ in reversed(license_scan.templates()) if name.startswith("BSD") and "DISCLAIMED" in text}
    expected = {
        "This project is licensed under the MIT License.": {"MIT"},
        "This project is licensed under the MIT License - see the LICENSE.md file for details": {"MIT"},
        "This project is licensed under the Mill License - see the LICENSE file for details.": set(),
        gnu.format("General", 2): {"GPL-2.0"}, gnu.format("General", 3): {"GPL-3.0"}, gnu.format("Lesser General", "2.1"): {"LGPL-2.1"},
        gnu.format("Lesser General", 3): {"LGPL-3.0"}, gnu.format("Affero General", 3): {"AGPL-3.0"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n\nPreamble": {"AGPL-3.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed "
        "with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": {"MPL-2.0"},
        known["BSD-3-Clause"]: {"BSD-3-Clause"}, known["BSD-2-Clause"]: {"BSD-2-Clause"},
        known["BSD-3-Clause"].replace("\n", "\n\n"): {"BSD-3-Clause"}, known["BSD-2-Clause"].replace("\n", "\n\n"): {"BSD-2-Clause"},
    }
    assert {text: set(scanner.scan(text)) for text in expected} == expected


def test_license_in_a_sentence_that_runs_over_a_line_break():
    text = "Mill is a parser. It is\nreleased under the Apache License,\nVersion 2.0. See the manual for\nall that it can do."
    scanner = license_scan.Scanner(license_scan.templates())
    assert set(scanner.scan(text)) == set(scanner.scan("# " + text.replace("\n", "\n# "))) == {"Apache-2.0"}


def test_main_text(spark):
    labelled = main_text.labelled_pages()
    model = main_text.train(labelled[::2] + labelled[1:4:2])
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>Corn &amp; bread</h1><p>Old\n mills<br><p>grind.</article>"
            "<div class=comments><p>What a nice story about mills, thank you!</p></div><footer>All rights reserved.")
    pages = spark.createDataFrame([(1, page, "u"), (2, None, None), (3, "", "u"), (4, "<p", "u")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract(pages, model).collect()}
    assert found[1] == "Corn & bread\nOld mills\ngrind." and found[2] == found[3] == ""
    assert main_text.extract(pages.where("false"), model).count() == 0


def test_tree_marginals_match_enumeration():
    tree = main_text.parse("<div class=post><p>Some words.</p><ul><li>a</ul></div>")
    model = main_text.TreeModel(np.linspace(-1, 1, main_text.WIDTH), 0.7, -1.3)
    own = [sum(model.weights[i] * x for i, x in f) for f in tree.found]
    whole, inside = 0.0, np.zeros(len(own))
    for states in product((0, 1), repeat=len(own)):
        score = sum(u for u, s in zip(own, states) if s)
        score += sum((model.inside if states[p] else model.outside) for p, s in zip(tree.parent, states) if p >= 0 and s)
        whole += math.exp(score)
        inside += math.exp(score) * np.array(states)
    odds = np.array(model.messages(tree)[1])
    assert np.allclose(1 / (1 + np.exp(-odds)), inside / whole)


def test_stages_keep_rows_whole(spark, docs, none, tmp_path):
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    docs.selectExpr("doc_id", "cast(1 as int) quality").write.parquet(f"{root}/labels.parquet")
    for stage in (stages.apply_quality_rules, stages.apply_quality_model, stages.drop_exact_duplicates, stages.drop_near_duplicates):
        kept = stage(spark, docs, root)
        assert kept.schema.names == docs.schema.names
        rows = kept.collect()
        assert {hashlib.md5(repr(tuple(r)).encode()).digest() for r in rows} <= {
            hashlib.md5(repr(r).encode()).digest() for r in odd_rows()}
        assert 3 in {r.doc_id for r in rows} or 4 in {r.doc_id for r in rows}
        assert stage(spark, none, root).count() == 0
    extra = docs.withColumn("score", F.lit(7.0))
    assert {r.score for r in stages.apply_quality_model(spark, extra, root).collect()} <= {7.0}


def test_pipeline_packs_the_tokens_of_what_it_keeps(spark, vocabulary, tmp_path):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i * 60:i * 60 + 60]) for i in range(6)]
    rows = [(i, t, "en", "web") for i, t in enumerate([*texts, texts[0], texts[1] + " more"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("score", F.lit(1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {2, 3, 4, 5, 6, 7}
    coder = Tokenizer.from_file(vocabulary)
    for r in packed:
        ids = coder.encode(dict((i, t) for i, t, *_ in rows)[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids, 0]
    assert len({r.sequence_id for r in packed}) == 1
