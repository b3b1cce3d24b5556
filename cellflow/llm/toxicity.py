"""Toxicity by multiple-instance learning: sentences are scored, only documents are labelled.

A document is toxic if at least one sentence is, so its score is the noisy-or of its sentence
scores, ``1 - prod(1 - p)``. The weights of words and word beginnings are fitted to document labels through
that formula, and afterwards the sentence scores show where the offence is.

* A null or empty text has one empty sentence, scored by the bias alone.
* Rows with a null label are left out of the fit; repeated rows count as often as they occur.
* Without any usable label every document gets a score near 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import Words, find_words, named, run_hashes, slices, text_bytes, texts_by_id, with_text_columns
from cellflow.sources.catalog import read_table

#: The fit reads at most so many labelled documents, those with the smallest hashed ids.
TRAINING_DOCUMENTS = 4000
#: A feature gets a weight if it occurs in so many toxic ones, so many standard deviations over chance.
LEAST_DOCUMENTS = 3
LEAST_SURPRISE = 4.0
PREFIX_BYTES = (4, 5, 6, 7, 8)
PENALTY = 1e-5
TOXIC_AT = 0.3
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class SentenceModel:
    """Weights of features (sorted), and the logit of a sentence without any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_starts(words: Words) -> np.ndarray:
    """For every word, whether it is the first of a sentence."""
    ended = np.concatenate(([0], np.cumsum(_ENDS[words.data])))[words.starts]
    first = np.ones(len(ended), dtype=bool)
    first[1:] = ended[1:] != ended[:-1]
    first[words.offsets[:-1][words.offsets[:-1] < len(ended)]] = True
    return first


def _log_miss(logit: np.ndarray) -> np.ndarray:
    """log(1 - sigmoid(logit))"""
    return -np.logaddexp(0, logit)


def word_features(words: Words) -> np.ndarray:
    """One row of 32-bit features per word: the word itself, then its first bytes.

    Insults are inflected and compounded, so beginnings generalise where whole words are rare.
    """
    starts = [run_hashes(words.sums, words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n) for n in PREFIX_BYTES]
    return np.stack([words.hashes, *starts], axis=1).astype(np.uint32)


def _found(features: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, place in ``kept``) of every feature of a word that is in the sorted ``kept``."""
    likely = np.zeros(1 << 16, dtype=bool)
    likely[kept & 0xFFFF] = True
    word, kind = np.nonzero(likely[features & 0xFFFF])
    found = features[word, kind]
    place = np.minimum(np.searchsorted(kept, found), len(kept) - 1)
    same = kept[place] == found
    return word[same], place[same]


def sentence_logits(words: Words, model: SentenceModel) -> tuple[np.ndarray, np.ndarray]:
    """Logit of each sentence that has words, and the index of its first word."""
    at = np.flatnonzero(sentence_starts(words))
    if not len(at) or not len(model.features):
        return np.full(len(at), model.bias), at
    word, feature = _found(word_features(words), model.features)
    sentence = np.searchsorted(at, word, side="right") - 1
    return np.bincount(sentence, model.weights[feature], len(at)) + model.bias, at


def document_scores(words: Words, model: SentenceModel) -> np.ndarray:
    """Noisy-or of the sentence scores of each text.

    Only what a sentence scores above the bias counts, so a long clean text scores no higher than a
    short one.
    """
    base = _log_miss(np.array(model.bias))
    logits, at = sentence_logits(words, model)
    sums = np.concatenate(([0], np.cumsum(_log_miss(logits) - base)))
    place = np.searchsorted(at, words.offsets)
    return -np.expm1(np.minimum(sums[place[1:]] - sums[place[:-1]], 0) + base)


def telling_features(toxic: np.ndarray, docs: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Features that toxic documents have far more often than chance allows.

    ``docs`` and ``features`` hold one entry per word.
    """
    pairs = np.unique(docs.astype(np.uint64) << np.uint64(32) | features)
    owner, feature = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
    kept, place = np.unique(feature, return_inverse=True)
    seen = np.bincount(place, minlength=len(kept))
    bad = np.bincount(place, toxic[owner].astype(float), len(kept))
    share = toxic.mean()
    surprise = (bad - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return kept[(bad >= LEAST_DOCUMENTS) & (surprise >= LEAST_SURPRISE)]


def fit(toxic: np.ndarray, docs: np.ndarray, sentences: np.ndarray, features: np.ndarray, steps: int = 300) -> SentenceModel:
    """Fit feature weights to document labels by gradient steps through the noisy-or.

    ``docs`` (index in ``toxic``) and ``sentences`` (numbered over all documents) have one entry per
    word, ``features`` one row.
    """
    bias = -6.0
    # One kind of feature at a time, which keeps the driver's memory low.
    kept = np.unique(np.concatenate([telling_features(toxic, docs, features[:, k]) for k in range(features.shape[1])])) if toxic.any() else np.zeros(0, np.uint32)
    if not len(kept):
        return SentenceModel(kept, np.zeros(0), bias)
    word, feature = _found(features, kept)
    _, first, sentence = np.unique(sentences[word], return_index=True, return_inverse=True)
    of = docs[word][first]
    base = _log_miss(np.array(bias))
    weights, m, v = np.full(len(kept), 0.5), np.zeros(len(kept)), np.zeros(len(kept))
    for step in range(1, steps + 1):
        logit = np.bincount(sentence, weights[feature], len(of)) + bias
        miss = np.minimum(np.bincount(of, _log_miss(logit) - base, len(toxic)), 0) + base
        # Slope of the log likelihood by the log miss, then by the logit.
        pull = np.where(toxic, np.exp(miss) / -np.expm1(miss), -1.0)
        slope = pull[of] * np.exp(logit + _log_miss(logit))
        gradient = np.bincount(feature, slope[sentence], len(kept)) / len(toxic) - PENALTY * (1 + weights)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        weights += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        weights = np.maximum(weights, 0)
    return SentenceModel(kept, weights, bias)


def _sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for lo, hi in slices(texts):
            words = find_words(texts[lo:hi])
            sentence = np.cumsum(sentence_starts(words)) - 1
            features = word_features(words)
            at = words.offsets
            yield pa.RecordBatch.from_pydict(
                {
                    "label": batch.column("label")[lo:hi],
                    "sentences": [sentence[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])],
                    "features": [features[a:b].tobytes() for a, b in zip(at, at[1:])],
                }
            )


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fit a model to a sample of ``TRAINING_DOCUMENTS`` labelled documents.

    The sample is fixed in size, so its ids can be broadcast and its words fit on the driver.
    """
    chosen = (
        labels.select(named(id_col).cast("long").alias("id"), named(label_col).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(TRAINING_DOCUMENTS)
    )
    sample = (
        texts_by_id(docs, id_col, text_col)
        .join(F.broadcast(chosen), "id")
        .select("text", "label")
        .mapInArrow(_sentence_words, "label int, sentences binary, features binary")
        .toArrow()
    )
    toxic = sample.column("label").to_numpy() > 0
    sizes = np.array(pc.binary_length(sample.column("sentences")).to_pylist(), np.int64) // 4
    if not sizes.sum():
        return SentenceModel(np.zeros(0, np.uint32), np.zeros(0), -6.0)
    owners = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
    sentences = _unpacked(sample.column("sentences"))
    # Sentences are numbered over a batch, so a new one begins with each document or number.
    sentences = np.cumsum(np.concatenate(([False], (sentences[1:] != sentences[:-1]) | (owners[1:] != owners[:-1]))), dtype=np.uint32)
    features = _unpacked(sample.column("features")).reshape(len(owners), -1)
    del sample
    return fit(toxic, owners, sentences, features)


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """The 32-bit numbers of all rows."""
    return np.concatenate([text_bytes(chunk)[0].view(np.uint32) for chunk in column.chunks])


def score(docs: DataFrame, model: SentenceModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows with ``score``, from 0 to 1, and ``worst_sentence``.

    ``worst_sentence`` is the number, from 0, of the sentence with the highest score among those that
    have words, the first of equals; null if the text has no words. Columns of these names are replaced.
    """

    def scored(texts: pa.Array) -> list[pa.Array]:
        words = find_words(texts)
        logits, at = sentence_logits(words, model)
        place = np.searchsorted(at, words.offsets)
        worst = [int(np.argmax(logits[a:b])) if b > a else None for a, b in zip(place, place[1:])]
        return [pa.array(document_scores(words, model), pa.float64()), pa.array(worst, pa.int32())]

    return with_text_columns(docs, text_col, "score double, worst_sentence int", scored, keep)


def is_held_out(doc_id: str = "doc_id"):
    """The quarter of documents whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(named(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"),
        "worst_sentence",
    )
