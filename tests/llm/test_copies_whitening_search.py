"""Exact copies, whitening and lexical search against brute-force versions on
small made-up rows."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest

from parlance.llm import exact_copies, lexical_search, whitening
from tests.llm.test_text_operators import made_up

LONG = made_up(3000, 1)
#: Copies, long common beginnings, texts that end where others go on, and a group that holds most rows.
TEXTS = ([(i, "the same notice " * 40) for i in range(60)] + [(100 + i, LONG + str(i % 3)) for i in range(9)]
         + [(200, "12345678"), (201, "12345678"), (202, "123456789"), (203, "1234567"), (204, "é"), (205, "é"), (206, "É")]
         + [(300, None), (301, ""), (None, ""), (None, "only nameless"), (None, "only nameless"), (302, " ")]
         + [(400, "twice"), (400, "twice"), (399, "twice")])


def by_text(rows):
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return groups


def test_every_copy_names_the_one_that_stays(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(5)
    got = collections.Counter(map(tuple, exact_copies._copies(exact_copies._numbered(docs)).drop("row").collect()))
    want = collections.Counter()
    for text, ids in by_text(TEXTS).items():
        best = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, best, len(ids), False, digest) for i in ids)
        want[best, best, len(ids), False, digest] -= 1
        want[best, best, len(ids), True, digest] += 1
    assert got == +want


def test_dropping_copies_keeps_columns(spark):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in TEXTS], "doc_id long, text string, row string, `a.b` int")
    kept = exact_copies.drop_copies(docs)
    assert kept.dtypes == docs.dtypes
    rows = kept.collect()
    assert sorted(r["text"] or "" for r in rows) == sorted(by_text(TEXTS))
    assert exact_copies.drop_copies(docs.limit(0)).count() == 0


def embedded(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 40)) * np.geomspace(5, 0.05, 40)).tolist()
    unusable = [None, [], [1.0] * 39 + [None], [math.nan] * 40, [math.inf] * 40, [1e300] * 40, [1.0, 2.0]]
    got = whitening.whiten(embedded(spark, vectors + unusable + vectors[:1])).toPandas()
    x = np.floor(1024 * np.array(vectors + vectors[:1])) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-8)
    first = got.drop_duplicates("component").sort_values("component")
    assert np.allclose(first["explained"], values[:-9:-1] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {401}
    exact = [sum((401 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist() == exact


@pytest.mark.parametrize("vectors,components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 0.0], [2.0, 0.0]], 1),
                                                ([[1.0, 0.0, 0.5], [2.0, 3.0, 0.5], [0.0, 1.0, 0.5]], 2)])
def test_directions_without_variance_are_left_out(spark, vectors, components):
    got = whitening.whiten(embedded(spark, vectors)).collect()
    assert len(got) == components * len(vectors)


def ranked(docs, items, k=10):
    """The scores of the ranking rule, one document and term at a time."""
    split = [re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for _, text in docs + items]
    texts, queries = split[:len(docs)], split[len(docs):]
    n, length = sum(map(bool, texts)), sum(map(len, texts))
    held = collections.Counter(term for text in texts for term in set(text))
    for (item, _), query in zip(items, queries):
        scores = []
        for (doc, _), text in zip(docs, texts):
            m = 25 + 75 * len(text) * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * text.count(t) // (1000 * text.count(t) + 8 * m))
                        for t in query if t in text)
            scores += [(-score, doc is None, doc)] if score else []
        yield from ((item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1))


def test_search_ranks_like_scoring_every_document(spark, monkeypatch):
    docs = [(i, made_up(30 + i % 5, i % 40)) for i in range(300, 0, -1)] + [(1000 + i, "Zürich, ZÜRICH! zürich\x7f42") for i in range(30)]
    docs += [(None, docs[0][1]), (2000, None), (2001, ""), (2002, "... \t"), (2003, "only here"), (5, docs[0][1]), (2004, made_up(20_000, 9))]
    items = [(f"q{i}", made_up(12, i)) for i in range(12)] + [("z", "zürich 42 42"), ("none", "unheard of"), ("empty", ""), ("null", None), ("one", "HERE")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id string, text string"))
    want = sorted(ranked(docs, items))
    assert sorted(map(tuple, lexical_search.search(*tables).collect())) == want
    monkeypatch.setattr(lexical_search, "GROUP_QUERIES", 6)
    monkeypatch.setattr(lexical_search, "CELLS", 500)
    assert sorted(map(tuple, lexical_search.search(*tables).collect())) == want


def test_search_without_rows(spark):
    some, none = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([(1, "a")], []))
    for docs, queries in ((some, none), (none, some), (none, none)):
        assert lexical_search.search(docs, queries.toDF("item_id", "text")).count() == 0
