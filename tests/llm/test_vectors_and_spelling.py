"""Vector compression, nearest vectors and spelling variants against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from specweave.llm import codebooks, neighbours, spelling

VECTORS = "vec_id long, embedding array<float>, label int, id long, v string, code int, error string"
ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]


def _table(spark, rows):
    """Vectors with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, v, i % 3 if i else None, 7, "x", 1, "y") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    near = rng.normal(size=(1, 8)) + 0.01 * rng.normal(size=(30, 8))
    rows = np.concatenate([rng.normal(size=(170, 8)), near, np.repeat(near[:1], 30, axis=0)]).astype(np.float32)
    return [list(map(float, row)) for row in rows]


def _plain_codes(kept, parts, entries, rounds):
    """Each step in integers, one part and one entry at a time."""
    width = len(kept[0][1]) // parts
    ints = {i: [math.floor(256 * x) for x in v] for i, v in kept}
    books = [[ints[i][p * width : (p + 1) * width] for i in sorted(ints)[:entries]] for p in range(parts)]

    def assign(p, v):
        far = [sum((a - b) ** 2 for a, b in zip(v[p * width : (p + 1) * width], e)) for e in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in ints.values():
                groups.setdefault(assign(p, v)[0], []).append(v[p * width : (p + 1) * width])
            for entry, members in groups.items():
                books[p][entry] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [assign(p, v) for p in range(parts)] for i, v in ints.items()}
    return books, {i: (bytes(e for e, _ in f), sum(d for _, d in f)) for i, f in found.items()}


def test_codes_equal_a_plain_version(spark, vectors):
    rows = list(enumerate([*vectors, *ODD]))
    table = _table(spark, rows).repartition(5)
    books = codebooks.learn_codebooks(table, parts=4, entries=16)
    got = {r.vec_id: (bytes(r.code), r.error) for r in codebooks.encode(table, books).collect()}
    usable = [(i, v + [0.0] * (8 - len(v))) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want_books, want = _plain_codes(usable, 4, 16, 2)
    assert books.tolist() == want_books
    assert got == want


def test_codes_of_few_and_no_vectors(spark, vectors):
    few = _table(spark, [(1, vectors[0]), (1, vectors[1]), (None, vectors[2])])
    books = codebooks.learn_codebooks(few, parts=4)
    coded = codebooks.encode(few, books, keep=["vec_id", "error"]).collect()
    assert books.shape == (4, 3, 2) and [r[3] for r in coded] == [0, 0, 0]
    assert np.allclose(codebooks.decode(np.array([[0] * 4]), books), vectors[0], atol=1 / 256)
    none = _table(spark, [(1, None)])
    assert codebooks.encode(none, codebooks.learn_codebooks(none)).collect() == []


def _true_neighbours(rows, queries, count):
    units = [(i, np.array(v, float)) for i, v in rows if v and any(v) and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, x in units:
        if q in queries:
            scored = sorted((-math.fsum(a * b for a, b in zip(x, y)), i) for i, y in units if i != q)
            out[q] = [(i, -s) for s, i in scored[:count]]
    return out


def test_nearest_vectors_find_the_true_ones(spark, vectors):
    rows = list(enumerate([*vectors, *ODD]))
    table = _table(spark, rows).repartition(5)
    found = neighbours.nearest_vectors(table, table.filter("vec_id % 4 = 0"), count=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    want = _true_neighbours(rows, set(range(0, len(rows), 4)), 20)
    assert got.keys() == want.keys() and all(len(g) == 20 for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)
    exact = {q: dict(_true_neighbours(rows, {q}, len(rows))[q]) for q in list(want)[:5]}
    assert all(abs(s - exact[q][i]) < 1e-9 for q in exact for i, s in got[q])
    # Copies of one vector tie, so the smaller ids come first.
    assert [i for i, _ in got[200]] == [i for i, _ in want[200]]


def test_every_probe_finds_every_neighbour(spark, vectors):
    rows = list(enumerate(vectors[:60]))
    table = _table(spark, rows)
    found = neighbours.nearest_vectors(table, table.filter("vec_id = 3"), count=100, recall=1.0).collect()
    want = _true_neighbours(rows, {3}, 100)[3]
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [i for i, _ in want]


def test_nearest_vectors_without_queries_or_vectors(spark, vectors):
    table = _table(spark, [(1, vectors[0]), (2, None)])
    assert neighbours.nearest_vectors(table, table.filter("vec_id = 2")).collect() == []
    assert neighbours.nearest_vectors(table, table).collect() == []


def test_large_tables_get_more_buckets():
    sizes = [neighbours.CrossPolytope(64, rows, 1).buckets for rows in (100, 10**6, 10**8, 10**9)]
    assert sizes[0] == 128 and all(s * neighbours.BUCKET_ROWS >= n for s, n in zip(sizes[1:], (10**6, 10**8, 10**9)))


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_equal_a_plain_version(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("aetnoré", k=rng.randint(7, 10))) for _ in range(40)] + ["aaaaaaaa", "Éternelle"]
    uses = Counter()
    for word in base:
        uses[word] += rng.choice([3, 40, 400, 5000])
        for _ in range(8):
            at, letter = rng.randrange(len(word)), rng.choice("aexß")
            uses[rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])] += rng.choice([1, 2, 30])
    rows = [(w, n - 1, "x") for w, n in uses.items()] + [(w, 1, "y") for w in uses] + [(None, 5, "z")]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, uses long, near string").repartition(4))

    n = {w: c for w, c in uses.items() if len(w) >= 7 and c >= 2}
    near = {w: [o for o in n if _one_edit(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert {tuple(r) for r in got.collect()} == want
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len({root(w) for w in n}) < len(n)


def test_words_of_texts(spark):
    docs = [(1, "The GARDENER's garden: Gardener ÉTERNELLE\x00gardeners", 1), (2, None, 1), (3, "", 1), (4, "x" * 20_000, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, word int")
    assert {tuple(r) for r in spelling.words(table).collect()} == {
        (1, "gardener", 2), (1, "Éternelle", 1), (1, "gardeners", 1), (4, "x" * 20_000, 1),
    }
    assert spelling.spelling_variants(spelling.words(table.filter("doc_id = 2"))).collect() == []
