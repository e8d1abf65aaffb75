"""Vector codes and whitening equal plain NumPy versions on small made-up vectors, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import vector_codes, whitening

# ``code``, ``vector``, ``entry`` and ``at`` are also names that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector int, entry int, at int"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    found = [(i, r.normal(0, 0.2, 12).astype(np.float32).tolist(), i % 3) for i in range(300)]
    found += [(1000 + i, found[7][1], None) for i in range(150)]
    odd = [None, [], [0.1] * 11 + [None], [0.1] * 11 + [float("nan")], [0.1] * 11 + [float("inf")], [0.5] * 5]
    return found + [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(None, found[9][1], None), found[3]]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "own", 1, 2, 3) for r in rows], SCHEMA).repartition(5)


def whole(rows):
    return [(i, np.array(v, dtype=np.float64)) for i, v, _ in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all()]


def split(vectors):
    return np.array([np.floor(256 * v).astype(int).reshape(4, 3) for v in vectors])


@pytest.mark.parametrize("rounds", [1, 2, 4])
def test_codes(vectors, rows, rounds):
    named = [(i, v) for i, v in whole(rows) if i is not None]
    known, books = split(v for _, v in named), split(v for _, v in sorted(named, key=lambda r: r[0])[:20]).swapaxes(0, 1)

    def assign(points):
        far = np.square(points[:, :, None, :] - books[None]).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        at, _ = assign(known)
        for p in range(4):
            for e in set(at[:, p].tolist()):
                books[p, e] = [sum(column) // len(column) for column in known[at[:, p] == e, p].T.tolist()]
    found = vector_codes.train_codebooks(vectors.where("vec_id is not null"), "vec_id", parts=4, entries=20, rounds=rounds)
    assert (found.entries == books).all()
    codes, errors = assign(split(v for _, v in whole(rows)))
    coded = vector_codes.encode_vectors(vectors, found)
    assert coded.columns == [*vectors.columns, "error"]
    got = coded.collect()
    assert len(got) == len(rows)
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in got if r.code) == sorted(
        (str(i), bytes(c.tolist()), int(e)) for (i, _), c, e in zip(whole(rows), codes, errors))
    close = vector_codes.decode_vectors(coded.where("vec_id = 1007"), found).first()
    assert len(close.decoded) == 12 and np.allclose(close.decoded, close.embedding, atol=0.3)


def test_few_vectors_fill_up_the_last_part(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0, -1.0]), (2, [0.0, 0.25, 3e30])], "vec_id long, embedding array<double>")
    books = vector_codes.train_codebooks(df, "vec_id", parts=2)
    assert books.entries.shape == (2, 2, 2)
    assert [(r.vec_id, list(r.code), r.error) for r in vector_codes.encode_vectors(df, books).orderBy("vec_id").collect()] == [(1, [0, 0], 0), (2, [1, 1], 0)]


def test_whitening(vectors, rows):
    x = np.array([np.floor(64 * v) for _, v in whole(rows)]).astype(int) + 1000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    model = whitening.fit_whitening(vectors, most=5, steps=64, shift=1000)
    assert model.n == n and (model.sums == sums).all() and model.identity_error < 1e-9
    assert np.allclose(model.variances, variances[::-1][:5]) and np.allclose(model.explained, variances[::-1][:5] / variances.sum())
    assert np.allclose(np.abs((model.components * axes[:, ::-1][:, :5]).sum(axis=0)), 1)
    white = whitening.whiten_vectors(vectors, model).select("vec_id", "whitened", "deviation").collect()
    assert len(white) == len(rows) and sum(r.whitened is None for r in white) == len(rows) - len(x)
    want = {i: (np.abs((v - sums / n) @ axes[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])), sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)))
            for (i, _), v in zip(whole(rows), x)}
    for r in white:
        if r.whitened:
            assert np.allclose(np.abs(r.whitened), want[r.vec_id][0]) and int(r.deviation) == want[r.vec_id][1]


def test_directions_without_variance_give_no_component(spark):
    r = np.random.default_rng(8)
    rows = [(i, [float(a), float(b), float(a + b), 7.0]) for i, (a, b) in enumerate(r.integers(-9, 9, (200, 2)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(df)
    assert len(model.variances) == 2 and model.identity_error < 1e-9
    same = whitening.fit_whitening(df.where("vec_id = 3"))
    assert same.n == 1 and whitening.whiten_vectors(df, same).first().whitened == []


def test_large_deviations_are_exact(spark):
    model = whitening.Whitening(10**9, np.array([3, 5]), np.eye(2), np.ones(2), np.ones(2), 0.0, 1, 0)
    df = spark.createDataFrame([([200_000.0, -7.0],)], "embedding array<double>")
    assert int(whitening.whiten_vectors(df, model).first().deviation) == (200_000 * 10**9 - 3) ** 2 + (-7 * 10**9 - 5) ** 2


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    for df in (none, none.limit(0)):
        assert vector_codes.train_codebooks(df, "vec_id") is None and whitening.fit_whitening(df) is None
        coded = whitening.whiten_vectors(vector_codes.encode_vectors(df, None), None)
        assert coded.columns == ["vec_id", "embedding", "code", "error", "whitened", "deviation"]
        assert coded.where("code is null and whitened is null").count() == df.count()
