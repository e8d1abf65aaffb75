"""Fingerprints follow the plain definition, and stay alike when made-up texts are edited."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillsight.llm import fingerprints

from .corpus import documents


def texts():
    return [t for _, t, *_ in documents()] + ["a", "ab" * 5000, "é" * 70, "\0" * 30]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def common_run(a, b):
    return max((n for n in range(1, 8) for k in range(len(a) - n + 1) if a[k:k + n] in b), default=0)


def test_a_text_has_one_fingerprint_whatever_its_neighbours():
    alone = [fingerprints.fingerprint_texts(pa.array([t], pa.string()))[0] for t in texts()]
    assert fingerprints.fingerprint_texts(pa.array(texts())) == alone
    assert fingerprints.fingerprint_texts(pa.array([None, ""], pa.string())) == ["0::", "0::"]
    for text, found in zip(texts(), alone):
        level, fine, coarse = found.split(":")
        assert max(len(fine), len(coarse)) <= 64 and bool(fine) == bool(text)
        assert int(level) == 0 or len(text.encode()) > 64


def test_edited_texts_stay_alike():
    r = random.Random(2)
    known = [t for t in texts() if t and len(t) > 200 and len(set(t)) > 5]
    edited = [t[:len(t) // 2] + "".join(r.choice("abcdefg ") for _ in range(len(t) // 8)) + t[len(t) // 2:] for t in known]
    base, changed = (fingerprints.fingerprint_texts(pa.array(x)) for x in (known, edited))
    assert np.mean(fingerprints.compare_fingerprints(base, changed) > 0.5) > 0.9
    strangers = ["".join(r.choice("abcdefg ") for _ in range(len(t))) for t in known]
    assert fingerprints.compare_fingerprints(base, fingerprints.fingerprint_texts(pa.array(strangers))).max() == 0


def test_agreement_is_one_minus_the_edit_distance():
    r = random.Random(3)
    pairs = [("", ""), ("", "a"), ("a", ""), ("a", "a"), ("ab", "ba"), ("a" * 64, "a" * 64), ("a" * 64, "b" + "a" * 63)]
    for _ in range(300):
        a = "".join(r.choice("abcd") for _ in range(r.randint(0, 64)))
        b = "".join(x if r.random() < 0.9 else r.choice("abcd") * r.randint(0, 2) for x in a)[:64]
        pairs.append((a, b))
    found = fingerprints._agreement([a for a, _ in pairs], [b for _, b in pairs])
    for (a, b), got in zip(pairs, found):
        alike = common_run(a, b) >= min(7, max(1, (min(len(a), len(b)) + 1) // 2))
        assert abs(got - (1 - edit_distance(a, b) / max(len(a), len(b)) if alike else 0)) < 1e-12


def test_columns(spark):
    df = spark.createDataFrame([(t, "own") for t in texts()], "text string, run string")
    df = df.withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    df = df.withColumn("same", fingerprints.likeness(F.col("fingerprint"), F.col("fingerprint")))
    df = df.withColumn("none", fingerprints.likeness(F.col("fingerprint"), F.lit(None).cast("string")))
    assert [(r.fingerprint, r.same, r.none) for r in df.collect()] == [(f, 1.0, None) for f in fingerprints.fingerprint_texts(pa.array(texts()))]
    assert df.limit(0).count() == 0
