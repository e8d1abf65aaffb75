"""Every exact operator equals a brute-force version on a small collection with odd rows, and takes an empty table."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tillsight.llm import bpe, contamination, fluency, languages, lines, near_duplicates, passages, personal, quality, tokenfile
from tillsight.session import new_output_path

from .corpus import ITEMS, SCHEMA, documents, items, lower, words

BYTE_LEVEL, WORD_LEVEL = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def shingles(text, size=5):
    w = words(lower(text))
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def in_order(rows):
    return sorted(map(str, rows))


def groups_of(rows):
    """For each row its shingles and the group that links of similar sets put it in."""
    sets = [shingles(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sets, group


def test_near_duplicates(docs):
    rows = documents()
    sets, group = groups_of(rows)
    least = defaultdict(list)
    for g, (doc_id, *_) in zip(group, rows):
        least[g].append(doc_id)
    want = [(r[0], len(s), min((i for i in least[g] if i is not None), default=None)) for r, s, g in zip(rows, sets, group)]
    found = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert in_order(map(tuple, found)) == in_order(want)
    kept = near_duplicates.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert kept.where("text rlike '\\\\S'").count() == len({g for g, s in zip(group, sets) if s})


def test_near_duplicates_among_edited_copies(spark):
    # Most copies have too many words of their own to be similar to any other.
    r = np.random.default_rng(11)
    base, rows = [f"w{i}" for i in range(300)], []
    for i in range(90):
        copy = list(base)
        for k in r.choice(300, r.integers(2, 25), replace=False):
            copy[k] = f"own{i}x{k}" if i % 3 else f"w{k + 1}"
        rows.append((i, " ".join(copy)))
    _, group = groups_of(rows)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", "component_id").collect())) == [(i, group.index(g)) for i, g in enumerate(group)]


def test_near_duplicate_estimate(spark):
    import pyarrow as pa

    texts = pa.array([" ".join(f"w{i}" for i in range(a, a + 400)) for a in (0, 40, 4000)])
    hashes, sizes = near_duplicates.shingle_sets(texts)
    bits = near_duplicates._signatures(hashes, sizes)[2]
    row = spark.createDataFrame([tuple(b.tolist() for b in bits)], "a array<long>, b array<long>, c array<long>")
    close, far = row.select(near_duplicates.estimate(F.col("a"), F.col("b")), near_duplicates.estimate(F.col("a"), F.col("c"))).first()
    assert abs(close - 356 / 436) < 0.2 and abs(far) < 0.2
    least = row.select(near_duplicates.least_difference(F.col("a"), F.col("b")), near_duplicates.least_difference(F.col("a"), F.col("a"))).first()
    assert 50 <= least[0] <= 80 and least[1] == 0  # 40 words at each end differ


def test_repeated_passages(docs):
    rows = [(i, words(t)) for i, t, *_ in documents()]
    count = Counter(tuple(w[a:a + 35]) for _, w in rows for a in range(len(w) - 34))
    want = []
    for doc_id, w in rows:
        gone = {k for a in range(len(w) - 34) if count[tuple(w[a:a + 35])] > 1 for k in range(a, a + 35)}
        want.append((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = passages.remove_repeated_passages(docs)
    assert in_order(map(tuple, found.select("doc_id", "n_words", "n_removed", "text").collect())) == in_order(want)


def test_passages_repeated_in_part(spark):
    # Pieces of one made-up passage, cut anywhere and repeated within texts, so that places share windows that others lack.
    r = random.Random(4)
    passage, rows = [f"p{i}" for i in range(120)], []
    for i in range(60):
        w = []
        for _ in range(r.randint(1, 4)):
            a = r.randrange(100)
            w += passage[a:a + r.randint(20, 70)] + [f"own{r.randrange(40)}" for _ in range(r.choice([0, 0, 1, 30]))]
        rows.append((i, " ".join(w)))
    rows.append((60, "again " * 90))
    count = Counter(tuple(w[a:a + 35]) for w in (t.split() for _, t in rows) for a in range(len(w) - 34))
    want = {}
    for i, t in rows:
        w = t.split()
        want[i] = len({k for a in range(len(w) - 34) if count[tuple(w[a:a + 35])] > 1 for k in range(a, a + 35)})
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()} == want


def test_runs_of_different_lines_are_marked():
    run, other = np.array([5 << 53 | 9 << 37, 5 << 53 | 8 << 37], dtype=np.uint64)
    blocks = [[(np.array([run, other]), np.array([1, 1], dtype=np.uint32))], [(np.array([other, run]), np.array([1, 2], dtype=np.uint32))]]
    chunk = pa.concat_tables([pa.Table.from_batches([lines._packed(b)]) for b in blocks])
    found = lines._shared_runs(chunk).to_pylist()
    assert chunk["chunk"].to_pylist() == [5, 5] and len(found) == 1 and found[0]["chunk"] == 5
    assert np.flatnonzero(np.unpackbits(np.frombuffer(found[0]["bits"], np.uint8), bitorder="little")).tolist() == [9]


def test_repeated_lines(docs):
    want, seen, done = [], [], {}
    for doc_id, text, *_ in sorted(documents(), key=lambda r: (r[0] is not None, r[0] or 0)):
        if text is not None and (doc_id, text) not in done:
            stays = []
            for line in text.split("\n"):
                runs = shingles(line.lower())
                if not any(runs and len(runs & s) >= 0.75 * len(runs | s) for s in seen):
                    stays.append(line)
                seen.append(runs)
            done[doc_id, text] = "\n".join(stays)
        want.append((doc_id, done.get((doc_id, text))))
    # Of two texts under one id either may come first, so that id is left out.
    found = lines.remove_repeated_lines(docs).select("doc_id", "text").collect()
    assert in_order(tuple(r) for r in found if r[0] != 7) == in_order(r for r in want if r[0] != 7)


def test_contamination(spark, docs):
    pattern = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items():
        w = words(lower(text), pattern)
        for a in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[a:a + 13])].add(item)
    want = []
    for doc_id, text, *_ in documents():
        w, hit, found = words(lower(text), pattern), set(), set()
        for size in {len(k) for k in windows}:
            for a in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[a:a + size])):
                    hit, found = hit | set(range(a, a + size)), found | ids
        want.append((doc_id, len(w), len(hit), sorted(found)))
    found = contamination.find_contamination(docs, spark.createDataFrame(items(), ITEMS))
    found = found.select("doc_id", "n_words", "n_hit", F.sort_array("items")).collect()
    assert in_order(map(tuple, found)) == in_order(want)


def test_tokens_round_trip(spark, docs):
    from tokenizers import Tokenizer

    special = [(900, "a<|endoftext|>b  \n\n 'll I'dq 12  x　  z !!'s", "", ""), (901, "İ ΑΣ é <|startoftext|>", "", "")]
    docs = docs.union(spark.createDataFrame(special, SCHEMA))
    rows = [(i, t or "") for i, t, *_ in documents() + special]
    library = Tokenizer.from_file(BYTE_LEVEL)
    found = bpe.decode_ids(bpe.encode_texts(docs, BYTE_LEVEL), BYTE_LEVEL).select("doc_id", "token_ids", "decoded").collect()
    assert in_order(map(tuple, found)) == in_order((i, library.encode(t, add_special_tokens=False).ids, t) for i, t in rows)

    library, path = Tokenizer.from_file(WORD_LEVEL), new_output_path(spark, "token-test")
    tokenfile.write_token_table(docs, path, WORD_LEVEL, end_id=2)
    stored = sorted(tokenfile.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in stored] == [0, *np.cumsum([len(r.token_ids) for r in stored])[:-1]]
    assert in_order((r.doc_id, r.token_ids) for r in stored) == in_order(
        (i, [*library.encode(t, add_special_tokens=False).ids, 2]) for i, t in rows)
    sums = {r.start: zlib.crc32(np.array(r.token_ids, dtype="<u4").tobytes()) for r in stored}
    assert {r.start: r.ids_crc32 for r in tokenfile.document_digests(spark, path).collect()} == sums


def test_direct_codes():
    values = np.random.default_rng(1).integers(0, 2**np.random.default_rng(2).integers(1, 31, 3000))
    codes = tokenfile.DirectCodes.from_bytes(tokenfile.DirectCodes.of(values).to_bytes())
    assert (codes.all() == values).all() and [codes[i] for i in range(3000)] == values.tolist()
    assert len(tokenfile.DirectCodes.of(values[:0]).all()) == 0


def test_personal_data(spark):
    # All names, numbers and keys are made up for this test.
    texts = {
        "é a.b@c.example.com, x": [("email", 2, 19)], "from 10.0.0.255 and 10.0.0.256": [("ip", 5, 15)],
        "+1 (269) 555-3296 4524132264652876": [("phone", 0, 17), ("card", 18, 34)],
        "pay to GB82 WEST 1234 5698 7654 32 now": [("iban", 7, 34)], "pay to GB83 WEST 1234 5698 7654 32 now": [],
        "Call 415-555-0132 or 415-555-0199": [("phone", 5, 17), ("phone", 21, 33)],
        "SSN: 123-45-6789, 987-65-4321": [("national_id", 5, 16), ("national_id", 18, 29)],
        "Tel." + " 415-555-0132," * 50: [("phone", 5 + 14 * i, 17 + 14 * i) for i in range(50)],
        "call 415-555-0132" + " then read on" * 4 + " 415-555-0199": [("phone", 5, 17)],
        "my-db-2-password=made-up-value-17": [("secret", 17, 33)],
        "reach me at 415-555-0132 (mobile)": [("phone", 12, 24)], "415-555-0132 is the part, " + "x" * 20 + " phone": [],
        "call 555-123-4567": [("phone", 5, 17)], "part 555-123-4567": [], "": [], None: [], "a" * 100_000 + "1" * 100_000: [],
    }
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, spans int")
    found = {r.text: [(s.kind, s.start, s.end) for s in r.personal_data] for r in personal.find_personal_data(df).collect()}
    assert found == texts


def test_plainly_matched_personal_data(spark):
    # Random strings of the characters that the patterns are made of.
    r, texts = random.Random(8), []
    for _ in range(3000):
        texts.append("".join(r.choice(["a", "é", "@", ".", "-", " ", "+", "(", ")", "_", "4", "0", "25", "4111 1111 1111 1111", "1.2.3.4", "a@b.c", "+12 (345) 678", "\n"])
                             for _ in range(r.randint(0, 30))))

    def digits(text):
        return [int(c) for c in text if c in "0123456789"]

    def luhn(text):
        d = digits(text)[::-1]
        return 14 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", luhn), "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    df = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    count = Counter()
    for row in personal.find_personal_data(df).collect():
        want = sorted((m.start(), k, m.end()) for k, (pattern, good) in kinds.items() for m in re.finditer(pattern, texts[row.at]) if good(m[0]))
        assert sorted((s.start, s.kind, s.end) for s in row.personal_data if s.plain) == want
        count.update(k for _, k, _ in want)
    assert min(count[k] for k in kinds) > 20


def test_quality(spark):
    rows = documents() + [(950, "#a *b* $5 % & | <x> ##", "", "")]
    docs, want = spark.createDataFrame(rows, SCHEMA), []
    for doc_id, text, *_ in rows:
        w, full = words(text), [x for x in (text or "").split("\n") if words(x)]
        count = Counter(tuple(w[a:a + 5]) for a in range(len(w) - 4))
        again = {k for a in range(len(w) - 4) if count[tuple(w[a:a + 5])] > 1 for k in range(a, a + 5)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        want.append((doc_id, len(w), sum(map(len, w)), symbols, len(full) - len(set(full)), len(again)))
    found = quality.score_quality(docs)
    assert in_order(map(tuple, found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())) == in_order(want)
    good = quality.posterior({"11111111": 900, "11000111": 80, "1111-111": 20})
    assert good["11111111"] > 0.5 > good["11000111"]


def test_languages_told_apart(spark):
    # Two invented languages with different letters.
    rng = np.random.default_rng(3)
    make = lambda letters, n: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(n))
    train = spark.createDataFrame([(make("abcde", 60), "x") for _ in range(20)] + [(make("vwöyz", 60), "y") for _ in range(20)]
                                  + [(None, "x"), ("abc", None)], "text string, lang string")
    model = languages.fit_languages(train)
    mixed = make("abcde", 70) + " " + make("vwöyz", 30)
    texts = [(make("abcde", 50),), (make("vwöyz", 50),), (mixed,), ("12 3!",), (None,), ("",)]
    found = languages.identify_languages(spark.createDataFrame(texts, "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["x", "y", "x", "und", "und", "und"]
    assert 0.6 < found[2].score < 0.8


def test_language_shares_do_not_depend_on_neighbours():
    # Invented languages: the fourth blends the others with words of its own, so it beats any two of them, but not all three.
    import pyarrow as pa

    rng = np.random.default_rng(3)
    make = lambda letters, n: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(n)) + " "
    parts = ("abcd", "efgh", "ijkl")
    texts = [make(p, 3000) for p in parts] + ["".join(make(p, 1000) for p in parts) + make("mnop", 3000)]
    grams = [languages._trigrams(languages.TextBlock(pa.array([t]))) for t in texts]
    model = languages.LanguageModel(list("ABCD"), np.array([np.bincount(g, minlength=languages.BUCKETS) for g in grams]))
    mixed, pair = "".join(make(p, 100) for p in parts), make("abcd", 100) + make("efgh", 100)
    alone, among = model.shares(pa.array([mixed]))[:, 0], model.shares(pa.array([pair, mixed]))[:, 1]
    assert np.flatnonzero(alone).tolist() == [0, 1, 2] and np.allclose(alone, among)


def test_fluency(docs):
    train = [words(lower(t)) + [None] for _, t, *_ in documents()]
    count = Counter(x for w in train for x in w)
    n, size = sum(count.values()), sum(count.values()) + len(count) + 1
    model = fluency.train(docs)
    rows = fluency.score_texts(docs, model).collect()
    want = [(i, len(w), round(sum(np.log10((count[x] + 1) / size) for x in w), 3)) for (i, *_), w in zip(documents(), train)]
    assert model.tokens == n
    assert in_order((r.doc_id, r.n_tokens, round(r.base_score, 3)) for r in rows) == in_order((a, b, float(c)) for a, b, c in want)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("shard", [1 << 22, 1 << 10])
def test_fluency_of_pairs(docs, monkeypatch, shard):
    monkeypatch.setattr(fluency, "SHARD", shard)
    texts = [words(lower(t)) + [None] for _, t, *_ in documents()]
    count, pairs = Counter(x for w in texts for x in w), Counter(p for w in texts for p in zip(w, w[1:]))
    size = sum(count.values()) + len(count) + 1

    def chance(before, word):
        step = max((s for s in fluency.STEPS.tolist() if s <= pairs[before, word]), default=0)
        return (step + fluency.MASS * (count[word] + 1) / size) / (count[before] + fluency.MASS)

    want = [np.log10((count[w[0]] + 1) / size) + sum(np.log10(chance(*p)) for p in zip(w, w[1:])) for w in texts]
    found = [r.score for r in fluency.score_texts(docs, fluency.train(docs)).collect()]
    # The filter takes a few counts for the next higher step, never for a lower one.
    more = np.sort(found) - np.sort(want)
    assert (more > -1e-6).all() and np.median(more) < 1e-6 and more.sum() < 0.001 * sum(map(len, texts))


def test_log_frequency_filter():
    r = np.random.default_rng(2)
    keys, counts = r.integers(0, 2**32, 200_000).astype(np.uint64), r.zipf(1.7, 200_000)
    keys, first = np.unique(keys, return_index=True)
    counts = np.minimum(counts[first], 10**9)
    found = fluency.LogFrequencyFilter.of(keys, counts)
    steps = np.append(0, fluency.STEPS)[found.steps(keys)]
    exact = fluency.STEPS[np.searchsorted(fluency.STEPS, counts, side="right") - 1]
    assert (steps >= exact).all() and (steps != exact).mean() < 0.002
    others = np.setdiff1d(r.integers(0, 2**32, 200_000).astype(np.uint64), keys)
    assert (found.steps(others) > 0).mean() < 0.001


def test_empty_tables(spark):
    none, no_items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], ITEMS)
    for result in (near_duplicates.keep_first_of_groups(none), passages.remove_repeated_passages(none), lines.remove_repeated_lines(none),
                   contamination.find_contamination(none, no_items), bpe.encode_texts(none, BYTE_LEVEL), quality.score_quality(none),
                   fluency.score_texts(none, fluency.train(none)), personal.find_personal_data(none),
                   languages.identify_languages(none, languages.fit_languages(none.withColumn("lang", F.lit("x"))))):
        assert result.count() == 0
