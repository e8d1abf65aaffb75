"""Columns of the caller come back as they were from every text operator and stage, whatever their names."""

from __future__ import annotations

import os

import pytest
from tillsight.llm import bpe, contamination, fluency, languages, lines, near_duplicates, passages, personal, quality

NAMES = ("score", "lang_pred", "lang_shares", "bad", "quality", "votes", "_key", "_gone", "_spans", "n_removed_lines", "row", "id", "word", "_drop", "n_words")


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["some plain words in a row here\nand a second line of text", "some plain words in a row here\nsomething else is said there", "one more text to keep", None]
    rows = [(i, t, "x", 0, *[5.0 + i] * len(NAMES)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} double" for c in NAMES))


OPERATORS = {
    "languages": lambda d: languages.identify_languages(d, languages.fit_languages(d)),
    "lines": lines.remove_repeated_lines, "quality": quality.score_quality, "personal": personal.find_personal_data,
    "passages": passages.remove_repeated_passages, "near duplicates": near_duplicates.keep_first_of_groups,
    "fluency": lambda d: fluency.score_texts(d, fluency.train(d)),
    "tokens": lambda d: bpe.encode_texts(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "contamination": lambda d: contamination.find_contamination(d, d.selectExpr("doc_id + 7 as item_id", "'never seen anywhere' as text")),
}
REPLACED = {"languages": {"score", "lang_pred", "lang_shares"}, "lines": {"n_removed_lines"}, "quality": {"quality", "votes", "n_words"},
            "passages": {"n_words"}, "fluency": {"score"}, "contamination": {"n_words"}}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_columns(docs, name):
    found = OPERATORS[name](docs)
    assert len(set(found.columns)) == len(found.columns)
    rows = found.collect()
    assert len(rows) == 4
    for row in rows:
        assert all(row[c] == 5.0 + row.doc_id for c in set(NAMES) - REPLACED.get(name, set()))
