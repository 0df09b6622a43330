"""Collocations, clusters and fingerprint groups against plain re-statements, with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from dockflow.llm import clustering, phrases, simhash
from dockflow.session import saved


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest place that links of at most two differing bits lead to, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    return group


def test_fingerprints_and_groups_match_plain_code(spark):
    pick = random.Random(5)
    vocabulary = [f"Wörd{i}" for i in range(40)]
    texts = [None, "", "\x0b \n", "one", "One two", "one two THREE", "one two three four", "É é É", "a\x1cb c\x85d e"]
    long = [pick.choice(vocabulary) for _ in range(900)]
    for _ in range(60):  # made-up near copies
        long[pick.randrange(900)] = pick.choice(vocabulary)
        texts.append("  ".join(long))
    texts += [texts[20], " ".join(long * 90)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    expected = [plain_fingerprint(t) for t in texts]
    rows = {r.doc_id: r for r in simhash.linked_groups(docs).collect()}
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == expected
    assert [rows[i].component_id for i in range(len(texts))] == plain_groups(expected)
    assert len({r.component_id for r in rows.values()}) < len(rows) - 10
    assert simhash.linked_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("crowd", [2, 64])
def test_fingerprint_links_connect_all_similar_ones(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(crowd)
    prints = {0, -1, 1 << 62}
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(25):
            prints.add(value - (value >> 63 << 64))
            for _ in range(pick.choice([1, 2, 2, 3])):
                value ^= 1 << pick.randrange(64)
    prints = sorted(prints)
    found = simhash.links(saved(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), "prints")).collect()
    unsigned = [p % (1 << 64) for p in prints]
    assert all(((a - b) and (a % (1 << 64) ^ b % (1 << 64)).bit_count() <= 2) for a, b in found)
    place = {p: i for i, p in enumerate(prints)}
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in found:
            group[place[a]] = group[place[b]] = min(group[place[a]], group[place[b]])
    assert group == plain_groups(unsigned)


def plain_collocations(rows, most, longest, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and f"\n{chr(10).join(p)}\n" in f"\n{chr(10).join(q)}\n" and b >= a for q, b in frequent.items()):
                continue
            n = total[lang]
            score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]], n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("tile", [2, 512])
def test_collocations_match_plain_counts(spark, monkeypatch, tile):
    monkeypatch.setattr(phrases, "MOST_PAIRS", 500)
    monkeypatch.setattr(phrases, "MOST_WORDS", 50)
    pick = random.Random(3)
    fixed = ["New York City", "ice cream", "à la carte", "the the the the the the", "of the", "de facto standard of care"]
    rows = [(None, None), ("en", ""), ("en", " . ,\t;"), ("und", "new york city\x1c"), (None, "Ice\tcream! Ice cream\rice cream")]
    for i in range(300):
        words = [pick.choice(fixed) if pick.random() < 0.3 else f"w{int(pick.paretovariate(0.8)) % 300}" for _ in range(40)]
        rows.append((pick.choice(["en", "de", None]), "".join(w + pick.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in words)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for most, least in ((2000, 12), (7, 5)):
        found = sorted(tuple(r) for r in phrases.collocations(docs, most, 5, least).collect())
        assert found == plain_collocations(rows, most, 5, least)
        assert len(found) >= 14
    assert phrases.collocations(docs.where("false")).count() == 0


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, j, d in found:
        inertia[j] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, j, d in found)


@pytest.mark.parametrize("scale", [0.1, 1e5])
def test_clusters_match_plain_kmeans(spark, scale):
    pick = np.random.default_rng(2)
    spots = pick.normal(size=(9, 64)) * scale
    vectors = [(spots[i % 9] + pick.normal(size=64) * scale * 0.4).astype(np.float32).tolist() for i in range(300)]
    rows = list(enumerate(vectors))
    rows += [(900, None), (901, vectors[0][:63]), (902, [float("nan"), *vectors[0][1:]]), (903, [None, *vectors[0][1:]]),
             (904, [float("-inf"), *vectors[0][1:]]), (905, []), (906, vectors[5]), (907, [0.0] * 64)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, cluster int")
    for rounds in (3, 8):
        found = sorted(tuple(r) for r in clustering.cluster_vectors(table, rounds=rounds).collect())
        assert found == plain_clusters(rows, 16, rounds)
    few = table.where("vec_id < 3")
    assert {r.distance for r in clustering.cluster_vectors(few).collect()} == {0}
    assert clustering.cluster_vectors(table.where("false")).count() == 0


def test_bounds_spare_most_vectors_a_rescan(spark):
    pick = np.random.default_rng(4)
    spots = pick.normal(size=(4, 64)) * 9
    rows = [(i, (spots[i % 4] + pick.normal(size=64)).tolist()) for i in range(400)]
    points = clustering.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64, 64)
    history = [np.floor(64 * spots)]
    for _ in range(3):
        points = saved(clustering.assign(points, history), "assigned")
        history.append(clustering.means(points, history[-1]))
    assert points.where("seen = 0").count() == 400
