"""Language-model scores: exact counts against plain Python, probabilities that add up, and held-out texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellflow.llm import language
from helpers import rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


def _base(rows):
    """Expected (id, held out, tokens, known, training tokens, base score), counted word by word."""
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, text in rows if not held[i] for w in _words(text))
    total, places = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    out = []
    for i, text in rows:
        words = _words(text)
        out.append((i, held[i], len(words), sum(w in counts for w in words), total, sum(math.log10((counts[w] + 1) / places) for w in words)))
    return out


@pytest.mark.parametrize("frequent", [3, 1 << 17])
def test_counts_match_plain_python(spark, scratch, monkeypatch, frequent):
    monkeypatch.setattr(language, "FREQUENT_WORDS", frequent)
    # Made-up texts with white space of every kind, capitals beyond ASCII, repeats and a null id.
    texts = [None, "", " \t", "One two ONE", "é É\x0btwo", "x y", "a\x1cb one", "two two two", "end."]
    rows = [(i, texts[i % len(texts)]) for i in range(60)] + [(None, "one"), (3, "other"), (3, "other")]
    spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").write.parquet(f"{scratch}/documents.parquet")
    got = language.document_scores(spark, scratch).collect()
    assert rows_of([tuple(r)[:6] for r in got]) == rows_of(_base(rows))
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_probabilities_of_a_softmax_add_up():
    rng = np.random.default_rng(4)
    table = rng.standard_normal((language.CLASS_ROWS, language.OUTCOMES)).astype(np.float32)
    by_class, _ = language.features(language.tokens(pa.array(["some words in a row", "", "more"])))
    tokens = by_class.shape[1]
    each = [np.exp(language.log_softmax(table, by_class, np.full(tokens, k))) for k in range(language.OUTCOMES)]
    assert tokens == 9 and np.allclose(np.sum(each, axis=0), 1, atol=1e-5)


def test_context_helps_on_held_out_documents(spark, data_root):
    rows = language.document_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out").collect()
    tokens = sum(r.n_tokens for r in rows)
    assert sum(r.score for r in rows) / tokens > sum(r.base_score for r in rows) / tokens + 0.1


def test_no_documents_and_none_to_learn_from(spark, scratch):
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    for name, rows in (("none", []), ("one", [(held, "a b")])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/{name}/documents.parquet")
        got = [tuple(r)[:6] for r in language.document_scores(spark, f"{scratch}/{name}").collect()]
        assert got == [(i, True, 3, 0, 0, 0.0) for i, _ in rows]
