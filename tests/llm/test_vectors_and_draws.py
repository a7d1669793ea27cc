import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerflow.llm import queries, simhash
from ledgerflow.llm.metric_tree import build_tree, nearest_entries
from ledgerflow.llm.radix_sort import radix_ranks
from ledgerflow.llm.resampling import resample
from ledgerflow.llm.simhash import simhash_groups


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("most_variants", [1 << 24, 40_000, 3000])  # one task, and stems split once and often
def test_fingerprint_groups_equal_brute_force(docs, words, odd, monkeypatch, most_variants):
    monkeypatch.setattr(simhash, "MOST_VARIANTS", most_variants)
    base = words(300, 1)
    changed = lambda seed: " ".join(random.Random(seed).choice(["new", w]) if i % 97 == seed % 97 else w for i, w in enumerate(base))
    texts = odd + ["É Ünï\x85ço\xa0de Words"] + [changed(s) for s in range(60)] + [" ".join(words(40, s)) for s in range(10, 40)] + [" ".join(base).upper()] * 5
    prints = [plain_fingerprint(t) for t in texts]
    group = groups_of(prints)
    assert len(set(group)) > 30 and max(Counter(group).values()) > 20
    found = sorted(simhash_groups(docs(texts)).collect())
    assert [(r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in found] == list(zip(range(len(texts)), prints, group))


def test_fingerprints_at_every_distance(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), n)) for p in prints for n in range(1, 8)]
    frame = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    links = {(r["a"] % 2**64, r["b"] % 2**64) for r in simhash._links(frame).collect()}
    place = {p: i for i, p in enumerate(prints)}
    root = simhash.roots(len(prints), *np.array([(place[a], place[b]) for a, b in links]).T)
    assert root.tolist() == groups_of(prints)


def test_fingerprint_groups_of_odd_rows(spark, docs):
    assert simhash_groups(docs(["a"]).where("false")).count() == 0
    rows = [(3, "one two"), (None, "one two"), (3, "one two"), (None, "something else")]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id")
    assert sorted(found.collect(), key=str) == sorted([(3, 3), (3, 3), (None, 3), (None, None)], key=str)


@pytest.mark.parametrize("spread", [5, 2**40, 2**63 - 1])
def test_radix_ranks_equal_a_sort(spark, monkeypatch, spread):
    monkeypatch.setattr("ledgerflow.llm.radix_sort.BLOCK_BITS", 5)
    rng = random.Random(spread)
    rows = [(rng.randint(-spread, spread), rng.randint(0, 300), i) for i in range(500)]
    ranked = radix_ranks(spark.createDataFrame(rows, "score long, id long, n long").repartition(3), {"score": True, "id": False})
    found = sorted(ranked.collect(), key=lambda r: r["place"])
    assert [r["place"] for r in found] == list(range(500))
    assert [(r["score"], r["id"]) for r in found] == sorted(((s, i) for s, i, _ in rows), key=lambda r: (-r[0], r[1]))
    assert sorted((r["score"], r["id"], r["n"]) for r in found) == sorted(rows)


def plain_resample(texts, targets):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for t in texts]
    bucket = lambda w: crc32(w.encode()) % 10000
    s = Counter(bucket(w) for ws in words for w in ws)
    t = Counter(bucket(w) for x in targets for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(x)))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for i, ws in enumerate(words):
        weight = sum(gain(bucket(w)) for w in ws) // len(ws) if ws else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(ws), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long_enough[: 10 * len(long_enough) // 100], 1):
        row[4] = rank
    return [tuple(r) for r in rows]


def test_resampling_equals_a_plain_version(spark, docs, words, odd):
    texts = odd + [" ".join(words(15 + i % 30, i)) + " Ünï-code_9, A.B" for i in range(300)] + [" ".join(words(30_000, 7))]
    targets = [" ".join(words(50, i)) for i in range(5)] + [None, ""]
    target = spark.createDataFrame([(t, 1) for t in targets], "text string, n int")
    assert sorted(resample(docs(texts), target).collect()) == plain_resample(texts, targets)
    assert resample(docs(texts).where("false"), target).count() == 0
    found = resample(spark.createDataFrame([(None, " ".join(words(40))), (1, "")], "doc_id long, text string"), target.where("false"))
    assert {(r["doc_id"], r["n_features"], r["score"] is None, r["rank"]) for r in found.collect()} == {(None, 40, True, None), (1, 0, False, None)}


@pytest.mark.parametrize("scale", [0, 1, 40])
def test_metric_trees_find_the_first_nearest_entry(scale):
    rng = np.random.default_rng(scale)
    for n in (1, 90, 3000):
        points = np.floor(rng.normal(size=(n, 3)) * scale).astype(np.int64)
        entries = np.floor(rng.normal(size=(20, 3)) * scale).astype(np.int64)
        tree = build_tree(points)
        entry, count, total = nearest_entries(tree, entries)
        wanted = ((tree.points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert (entry == wanted).all() and (count == np.bincount(wanted, minlength=20)).all()
        assert (total == [tree.points[wanted == i].sum(axis=0) for i in range(20)]).all()
        assert sorted(tree.order) == list(range(n)) and (points[tree.order] == tree.points).all()


def plain_codes(rows):
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    parts = np.floor(np.array([v for _, v, _ in kept]) * 256).astype(int).reshape(len(kept), 16, -1)
    books, codes, errors = [], [], 0
    for i in range(16):
        points, book = parts[:, i], parts[:64, i].copy()
        for last in (False, False, True):
            distance = ((points[:, None] - book) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            for j in () if last else set(code):
                book[j] = points[code == j].sum(axis=0) // (code == j).sum()
        books.append(book)
        codes.append(code)
        errors = errors + distance.min(axis=1)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    of_label = Counter()
    for (*_, label), e in zip(kept, errors):
        of_label[label] += int(e)
    return [(i, "".join(f"{c[n]:02x}" for c in codes), int(errors[n]), of_label[label], digest) for n, (i, _, label) in enumerate(kept)]


@pytest.mark.parametrize("n", [0, 20, 700])
def test_embedding_codes_equal_a_plain_version(spark, tmp_path, n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, 64)).round(3).tolist()
    rows = [(i, vectors[i % 400], None if i % 7 == 0 else i % 3) for i in range(n)]
    rows += [(1000, None, 1), (1001, [None] + [0.5] * 63, None), (-5, [math.nan] * 64, 2), (-6, [math.inf] + [0.0] * 63, 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, code string, n int")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.embedding_codes(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == (plain_codes(rows) if n else [])
