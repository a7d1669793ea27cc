import random
import re

import pytest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.decontaminate import find_contained
from ledgerflow.llm.line_dedup import remove_repeated_lines
from ledgerflow.llm.near_dedup import near_duplicates
from ledgerflow.llm.passages import LENGTH, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = [x.lower() if x.isascii() else x for x in WORD.findall(text or "")]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def changed(words, places):
    return [f"{w}x" if i in places else w for i, w in enumerate(words)]


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 3), (3, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 140)} | {3: 3, 5: 3}


def test_near_duplicates_equal_brute_force(docs, words, odd):
    base = words(200, 1)
    texts = odd + [" ".join(words(80, s)) for s in range(10, 20)]
    texts += [" ".join(changed(base, range(i))) for i in range(0, 40, 2)]  # a chain, each near the next
    texts += [" ".join(changed(base, {50, 100 + i})).upper() for i in range(30)]
    texts += [" ".join(base)] * 5 + [" ".join(words(20_000, 3))] * 2
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = sorted(near_duplicates(docs(texts)).collect())
    assert [tuple(r) for r in found] == [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_duplicates_among_texts_of_one_template(docs, words):
    base, rng, n = words(1600, 2), random.Random(4), 400
    changes = [{5 * at: f"new{i}" for at in rng.sample(range(300), 32)} for i in range(n)]
    pairs = {i: i + 150 for i in range(100, 140)}
    for i, j in pairs.items():  # 77 % similar, where others are to 68 %
        kept = [at for at in changes[j] if at not in changes[i]][:21]
        changes[j] = {at: changes[j][at] for at in kept} | dict(list(changes[i].items())[:11])
    found = near_duplicates(docs([" ".join(c.get(at, w) for at, w in enumerate(base)) for c in changes])).where("not kept")
    assert {r["component_id"]: r["doc_id"] for r in found.collect()} == pairs


def test_near_duplicates_of_an_empty_table(docs):
    assert near_duplicates(docs(["a"]).where("false")).count() == 0


def test_contained_items_are_found_at_any_length(spark, docs, words, odd):
    items = {1: words(12, 50), 2: words(60, 51), 3: words(700, 52), 4: ["short", "item"]}
    long = words(5000, 53)
    texts = odd + [" ".join(long[:2000] + items[1] + long[2000:]), " ".join(items[2][:20] + long + items[2][20:]), " ".join(changed(items[3], {300})), "Short  item", " ".join(items[2][:30])]
    table = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [(9, None), (None, texts[8])], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in find_contained(docs(texts), table).collect())
    assert found == [(8, 1), (9, 2), (10, 3), (11, 4)]
    assert find_contained(docs(texts), table.where("false")).count() == 0
    assert find_contained(docs(texts).where("false"), table).count() == 0


def test_every_contained_item_of_few_words_is_found(spark, docs, words):
    items = [[f"item{i}", *words(4 + i % 3, 3000 + i)] for i in range(400)]
    texts = [" ".join(words(40, 1000 + i) + item + words(40, 2000 + i)) for i, item in enumerate(items)]
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in find_contained(docs(texts), table).collect())
    assert found == [(i, i) for i in range(len(items))]


def test_repeated_runs_of_lines_lose_later_copies(docs, words, odd):
    line = lambda n, seed: " ".join(words(n, seed))
    run = [line(15, s) for s in range(5)]
    texts = odd + ["\n".join(["start", *run, "end"]), "\n".join([line(9, 70), *run, "", line(9, 71)]), "\n".join([line(60, 72), "between", line(60, 72)]), "\n".join(run[:2])]
    found = [r["text"] for r in remove_repeated_lines(docs(texts)).orderBy("doc_id").collect()]
    assert found == [*texts[:9], "\n".join([line(9, 70), "", line(9, 71)]), "\n".join([line(60, 72), "between"]), texts[11]]
    assert remove_repeated_lines(docs(texts)).columns == docs(texts).columns
    assert remove_repeated_lines(docs(texts).where("false")).count() == 0


def without_repeated_runs(texts, count):
    """Drop all lines of runs of 50 words that also begin earlier, looking at every run."""
    first, kept = {}, []
    for d, text in enumerate(texts):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a in range(len(filled)):
            total = 0
            for b in range(a, len(filled)):
                total += count(lines[filled[b]])
                if total >= 50 and first.setdefault(tuple(lines[i] for i in filled[a : b + 1]), (d, a)) < (d, a):
                    gone.update(filled[a : b + 1])
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return [k if t is not None else None for k, t in zip(kept, texts)]


@pytest.mark.parametrize("most", [1, 12, 70])  # words in a line
def test_repeated_lines_equal_brute_force(docs, words, most):
    rng = random.Random(most)
    lines = [" ".join(words(rng.randint(1, most), s)) for s in range(300)]
    texts = []
    for _ in range(60):
        text = rng.choices(lines, k=rng.randint(0, 8))
        for _ in range(rng.randint(0, 3)):
            at, n = rng.randrange(300), rng.randint(1, 240 // most + 2)
            text += [*lines[at : at + n], *rng.choices(["", *lines], k=2)]
        texts.append("\n".join(text))
    texts += ["\n".join(lines[:1] * 120), "\n".join((lines[:3] * 60))]
    found = [r["text"] for r in remove_repeated_lines(docs(texts)).orderBy("doc_id").collect()]
    expected = without_repeated_runs(texts, lambda line: line.count(" ") + 1)
    assert found == expected and sum(a != b for a, b in zip(texts, expected)) > 10


def test_a_longer_copy_of_a_copy_goes_whole(docs, words):
    groups = [words(55, s) for s in range(40)]
    texts = [t for g in groups for t in ("\n".join(g[:50]), "\n".join(g), "\n".join(g))]
    found = [r["text"] for r in remove_repeated_lines(docs(texts)).orderBy("doc_id").collect()]
    assert found == [t for g in groups for t in ("\n".join(g[:50]), "\n".join(g[50:]), "")]


def test_lines_without_spaces_count_by_their_characters(docs):
    rng = random.Random(1)
    lines = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(30)]
    found = [r["text"] for r in remove_repeated_lines(docs(["\n".join(lines), "\n".join(lines[3:]), lines[5]])).orderBy("doc_id").collect()]
    assert found == ["\n".join(lines), "", lines[5]]


def test_repeated_bytes_equal_brute_force(docs, words, odd):
    shared = " ".join(words(40, 80))
    texts = odd + [f"{shared} tail", f"é{shared[3:150]}", "ab" * 300, "x" * 99, "y" * 101, "z" + "y" * 99, shared[:99], f"{shared}{shared}", " ".join(words(3000, 81))]
    seen, expected = set(), []
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - LENGTH + 1):
            if raw[at : at + LENGTH] in seen:
                gone[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(raw[at : at + LENGTH])
        spans = sum(1 for g, before in zip(gone, b"\0" + gone) if g and not before)
        expected.append((i, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    found = remove_repeated_passages(docs(texts)).orderBy("doc_id").collect()
    assert [(*r[:4], bytes(r["kept"])) for r in found] == expected
    assert remove_repeated_passages(docs(texts).where("false")).count() == 0
