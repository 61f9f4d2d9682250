"""Repeat removal, ranked search and spelling variants against brute force and odd rows. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from melodex.llm import ranking, repeats, spelling

SCHEMA = "doc_id int, text string, id long, mark string, word string, n string, doc string, score string, item string, grp string"
EXTRA = (None,) * 8


def table(spark, rows, parts=5):
    """Rows of (id, text) with columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).repartition(parts)


def odd_rows(seed, letters, most):
    rnd = random.Random(seed)
    rows = [(i, " ".join(rnd.choices(letters, k=rnd.randrange(most)))) for i in range(200)]
    return [*rows, (200, None), (201, ""), (202, " \n\t "), (203, "Ab\u00a0c " * 4000), (204, rows[7][1])]


def without_repeats(rows, length):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        words, gone = re.findall("[^\x20\x09-\x0d]+", text or ""), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        result[doc] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return result


@pytest.mark.parametrize(("length", "letters", "most"), [(5, "ab", 60), (20, "a", 90), (20, "abc", 400), (1, "abcdef", 9), (9, "ab", 200)])
def test_repeat_removal_equals_brute_force(spark, length, letters, most):
    rows = odd_rows(length, letters, most)
    got = {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(table(spark, rows), length).collect()}
    assert got == without_repeats(rows, length)


def test_repeats_of_common_prefixes_are_found_in_lengthened_groups():
    texts = ["x " * 30 + f"a{i} " * 3 + "x " * 30 for i in range(40)]
    plain = repeats.Suffixes(list(range(40)), texts, 20, np.zeros(0, np.uint64))
    common, counts = np.unique(plain.prefix, return_counts=True)
    longer = repeats.Suffixes(list(range(40)), texts, 20, common[counts > 20])
    assert np.array_equal(plain.earliest, longer.earliest)
    assert np.unique(longer.prefix[longer.earliest], return_counts=True)[1].max() < counts.max()
    # Equal paths never part, so they still meet in one group.
    assert len(np.unique(longer.path)) == len(np.unique(np.stack([longer.path, longer.prefix]), axis=1)[0])


def test_repeat_removal_of_rows_sharing_ids_and_of_no_rows(spark):
    passage = " ".join(f"w{i}" for i in range(8))
    rows = [(1, passage), (1, passage), (None, "a " + passage), (2, passage + " end")]
    got = sorted(((r.doc_id, r.n_removed, r.text) for r in repeats.remove_repeats(table(spark, rows), 8).collect()), key=str)
    assert got == sorted([(None, 0, "a " + passage), (1, 8, ""), (1, 8, ""), (2, 8, "end")], key=str)
    assert repeats.remove_repeats(table(spark, []), 8).count() == 0


def best_documents(rows, items, k):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = [(i, c) for i, t in rows if (c := Counter(term.findall((t or "").translate(lower))))]
    total, held = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in docs:
            length = 25 + 75 * c.total() * len(docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in term.findall((text or "").translate(lower))
            )
            scores.append((-score, doc))
        result += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(result)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES_PER_PASS", 4)
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in "aBcdé中" for b in "xyz1É"]
    rows = [(i, "-".join(rnd.choices(words, k=rnd.randrange(30)))) for i in range(300)] + [(300, None), (301, ""), (302, "?! \x00"), (303, "ax " * 9000)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randrange(6)))) for i in range(8)] + [(8, None), (9, "unknown"), (10, "AX ax")]
    questions = spark.createDataFrame(items + items[:2], "item_id int, text string")
    got = sorted(map(tuple, ranking.rank_documents(table(spark, rows), questions, 7).collect()))
    assert got == best_documents(rows, items, 7)
    assert ranking.rank_documents(table(spark, []), questions).count() == 0
    assert ranking.rank_documents(table(spark, rows), questions.limit(0)).collect() == []


def test_bounds_are_never_below_scores():
    rnd = random.Random(5)
    counts = [Counter(f"t{rnd.randrange(9000)}".encode() for _ in range(400)) for _ in range(50)]
    queries = [Counter(f"t{rnd.randrange(9000)}".encode() for _ in range(60)) for _ in range(20)]
    asked = ranking.Queries(queries, {t: rnd.randrange(9000) for q in queries for t in q})
    bounds = asked.bounds(counts, np.full(50, 100))
    assert all(asked.score(q, c, 100) <= bounds[d, q] for q in range(20) for d, c in enumerate(counts))


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(rows, least_length, least_count):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for _, t in rows for w in re.findall("[A-Za-z\u00c0-\u00ff]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if n[f] >= 2 * n[w]}
    result = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        result.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(result, key=str)


@pytest.mark.parametrize(("letters", "part"), [("abé", 20_000), ("aabÀß", 40)])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, letters, part):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", part)
    rnd = random.Random(6)
    words = ["".join(rnd.choices(letters, k=rnd.randrange(4, 9))) for _ in range(400)]
    rows = [(i, "1 ".join(w.title() if i % 2 else w for w in rnd.choices(words, weights=[1.02**k for k in range(400)], k=200))) for i in range(60)]
    rows += [(None, None), (61, ""), (62, "ab " * 9000), (62, "x" * 7000), (62, "x" * 7000)]
    got = sorted(map(tuple, spelling.spelling_variants(table(spark, rows), 5, 2).collect()), key=str)
    assert got == variants(rows, 5, 2)
    assert {r[2] for r in got} < {r[0] for r in got}
    assert spelling.spelling_variants(table(spark, [])).count() == 0
