"""Log probability of whole texts under a maximum-entropy language model with hashed features.

A word is predicted in three steps: its class (from its last letters), its group within the class (from its
hash), and the word within the group (from its count in the corpus). The first two are softmaxes over 64
outcomes. Their weights are rows of two tables, looked up by hashes of the word before, of the two words
before, and of the endings of single words up to three places back, so the tables have a fixed size however
large the corpus is.

Training runs on all documents that are not held out. Every task starts from the same weights, improves
them on its own documents batch by batch, and returns what it changed; the changes are averaged row by row,
weighted by the tokens each task saw. Counts of all words are exact. The counts of the most frequent words
go to every task, and those of all others are joined to the documents that hold them.

A null text counts as empty: it has one token, its end. Words that were never seen share the place of one
word in their group. Rows that repeat an id are scored like any other; a null id is not held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import named, run_hashes, running_sums, slices, text_bytes
from cellflow.sources.catalog import read_table, staged

#: Outcomes of each softmax, as a power of two.
BITS = 6
OUTCOMES = 1 << BITS
#: Rows of the two weight tables.
CLASS_ROWS, GROUP_ROWS = 1 << 14, 1 << 15
#: Gradients of rows that occur up to so often in a step are added together.
SHORT_RUN = 12
#: Larger sums of weights count as this, so that no power of e overflows.
LARGEST_LOGIT = np.float32(60)
#: Letters at the end of a word that give its class.
ENDING_BYTES = 3
#: Tokens per gradient step.
STEP_TOKENS = 2048
RATE = 0.5
#: Tokens a training task should see at least, as each returns some megabytes of changes.
TASK_TOKENS = 4_000_000
#: Rows of a table that travel together.
CHUNK_ROWS = 256
#: Changes of one chunk are added up in so many branches first.
BRANCHES = 64
#: Tokens counted together before they leave a task.
COUNTED_TOGETHER = 1 << 22
#: Words whose counts go to every task, at 16 bytes each. All others are joined.
FREQUENT_WORDS = 1 << 17

_END = np.uint64(0x5851F42D4C957F2D)
_CLASS_SHIFT, _GROUP_SHIFT = (np.uint64(65 - rows.bit_length()) for rows in (CLASS_ROWS, GROUP_ROWS))
_ONES = np.ones(STEP_TOKENS * 8, np.float32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEEDS = np.random.default_rng(71).integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


@dataclass
class Tokens:
    """Tokens of several texts, each text's words and then its end; text i has ``[at[i]:at[i + 1]]``."""

    word: np.ndarray
    ending: np.ndarray
    leaf: np.ndarray  # class and group, as one number
    at: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    data, at = text_bytes(texts)
    data = _LOWER[data]
    space = _SPACE[data]
    first, last = ~space, ~space
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    begin, end = at[:-1][at[:-1] < at[1:]], at[1:][at[:-1] < at[1:]] - 1
    first[begin], last[end] = ~space[begin], ~space[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = running_sums(data)
    count = np.searchsorted(starts, at)
    where = np.arange(len(starts)) + np.searchsorted(at[1:], starts, side="right")
    offsets = count + np.arange(len(at))
    word, ending = np.full(offsets[-1], _END), np.full(offsets[-1], _END)
    word[where] = run_hashes(sums, starts, ends)
    ending[where] = run_hashes(sums, np.maximum(starts, ends - ENDING_BYTES), ends)
    top = np.uint64(64 - BITS)
    return Tokens(word, ending, (((ending >> top) << np.uint64(BITS)) | (word >> top)).astype(np.int64), offsets)


def features(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the class table and of the group table for every token, one line per feature."""
    place = np.arange(len(t.word)) - np.repeat(t.at[:-1], np.diff(t.at))

    def back(values: np.ndarray, k: int) -> np.ndarray:
        moved = np.concatenate((np.zeros(k, np.uint64), values[: len(values) - k]))
        return np.where(place >= k, moved, np.uint64(k))

    before, two_before = back(t.word, 1), back(t.word, 2)
    contexts = [before * _SEEDS[0], before * _SEEDS[1] + two_before * _SEEDS[2]]
    contexts += [back(t.ending, k) * _SEEDS[2 + k] for k in (1, 2, 3)]
    own_class = (t.leaf >> BITS).astype(np.uint64)
    # Row 0, and the first rows of the group table, hold what is true without any context.
    classes, groups = np.zeros((6, len(t.word)), np.uint16), np.zeros((4, len(t.word)), np.uint16)
    groups[0] = own_class
    for k, context in enumerate(contexts):
        classes[k + 1] = np.maximum(context >> _CLASS_SHIFT, 1)
    for k, context in enumerate(contexts[1:4]):
        groups[k + 1] = np.maximum((context + own_class * _SEEDS[7]) >> _GROUP_SHIFT, OUTCOMES)
    return classes, groups


def _logits(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = table.take(rows[0], axis=0)
    for row in rows[1:]:
        logits += table.take(row, axis=0)
    return np.minimum(logits, LARGEST_LOGIT, out=logits)


def log_softmax(table: np.ndarray, rows: np.ndarray, outcome: np.ndarray) -> np.ndarray:
    """Natural log of each token's probability of its outcome."""
    logits = _logits(table, rows)
    return logits[np.arange(len(outcome)), outcome] - np.log(np.exp(logits) @ _ONES[:OUTCOMES])


def _row_sums(gradient: np.ndarray, token: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the gradients of each run of tokens: short runs together, long ones by a product each."""
    total = gradient[token[begins]]
    more, k = np.flatnonzero(sizes > 1), 1
    while len(more) and k < SHORT_RUN:
        total[more] += gradient[token[begins[more] + k]]
        k += 1
        more = more[sizes[more] > k]
    for run, begin, size in zip(more.tolist(), begins[more].tolist(), sizes[more].tolist()):
        total[run] += _ONES[: size - k] @ gradient[token[begin + k : begin + size]]
    return total


def _improve(table: np.ndarray, squares: np.ndarray, seen: np.ndarray, rows: np.ndarray, outcome: np.ndarray) -> None:
    """One gradient step on a batch of tokens; each row's steps shrink as its gradients add up."""
    gradient = np.exp(_logits(table, rows))
    gradient /= (gradient @ _ONES[:OUTCOMES])[:, None]
    gradient[np.arange(len(outcome)), outcome] -= 1
    flat = rows.ravel()
    order = np.argsort(flat, kind="stable")
    ranked = flat[order]
    begins = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    sizes = np.diff(np.append(begins, len(ranked)))
    used = ranked[begins]
    total = _row_sums(gradient, order % len(outcome), begins, sizes)
    squares[used] += np.einsum("ij,ij->i", total, total)
    seen[used] += sizes
    table[used] -= total * (RATE / np.sqrt(squares[used] + 1e-6))[:, None]


@dataclass
class Model:
    """Weights of both softmaxes."""

    classes: np.ndarray
    groups: np.ndarray

    @staticmethod
    def new() -> Model:
        return Model(np.zeros((CLASS_ROWS, OUTCOMES), np.float32), np.zeros((GROUP_ROWS, OUTCOMES), np.float32))

    def log_probabilities(self, t: Tokens) -> np.ndarray:
        """Natural log of the probability of every token's class and group, given the tokens before it."""
        out = np.zeros(len(t.word))
        by_class, by_group = features(t)
        for lo in range(0, len(out), STEP_TOKENS):
            step = slice(lo, lo + STEP_TOKENS)
            leaf = t.leaf[step]
            out[step] = log_softmax(self.classes, by_class[:, step], leaf >> BITS)
            out[step] += log_softmax(self.groups, by_group[:, step], leaf & (OUTCOMES - 1))
        return out


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            part = batch.slice(lo, hi - lo)
            yield part, tokens(part.column("text"))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``leaf`` and ``n`` of every distinct token of the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            word, first, n = np.unique(np.concatenate([t.word for t in held]), return_index=True, return_counts=True)
            leaf = np.concatenate([t.leaf for t in held])[first]
            return pa.RecordBatch.from_pydict({"word": word.view(np.int64), "leaf": leaf.astype(np.int32), "n": n})

        held: list[Tokens] = []
        for _, t in _token_batches(batches):
            held.append(t)
            if sum(len(t.word) for t in held) >= COUNTED_TOGETHER:
                yield flush()
                held = []
        if held:
            yield flush()

    return texts.select("text").mapInArrow(counted, "word long, leaf int, n long").groupBy("word").agg(F.min("leaf").alias("leaf"), F.sum("n").alias("n"))


def _averaged(parts: DataFrame, *keys: str) -> DataFrame:
    """Average changes of the same chunk. Its parts pass one by one, so their number doesn't matter."""

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen, total = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                n = np.frombuffer(row["seen"], np.float64)
                change = np.frombuffer(row["change"], np.float16).reshape(len(n), -1) * n[:, None]
                if now == (row["branch"], row["chunk"]):
                    seen, total = seen + n, total + change
                    continue
                if now is not None:
                    yield _packed(*now, seen, total / np.maximum(seen, 1)[:, None])
                now, seen, total = (row["branch"], row["chunk"]), n, change
        if now is not None:
            yield _packed(*now, seen, total / np.maximum(seen, 1)[:, None])

    return parts.repartition(*keys).sortWithinPartitions("branch", "chunk").mapInArrow(averaged, _CHANGES_DDL)


def _packed(branch: int, chunk: int, seen: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    """What one task, or several, changed in a chunk of rows, and how many tokens each row saw."""
    columns = {"branch": [branch], "chunk": [chunk], "seen": [seen.tobytes()], "change": [change.astype(np.float16).tobytes()]}
    return pa.RecordBatch.from_pydict(columns, _CHANGES)


_CHANGES = pa.schema([("branch", pa.int32()), ("chunk", pa.int32()), ("seen", pa.binary()), ("change", pa.binary())])
_CHANGES_DDL = "branch int, chunk int, seen binary, change binary"


def train(texts: DataFrame, start: Model | None = None) -> Model:
    """One round of training on all texts, from ``start`` or from weights of zero."""
    start = start or Model.new()

    def improved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [start.classes.copy(), start.groups.copy()]
        squares, seen = ([np.zeros(len(table), kind) for table in tables] for kind in (np.float32, np.float64))
        for _, t in _token_batches(batches):
            outcomes = (t.leaf >> BITS, t.leaf & (OUTCOMES - 1))
            for k, rows in enumerate(features(t)):
                for lo in range(0, len(t.word), STEP_TOKENS):
                    step = slice(lo, lo + STEP_TOKENS)
                    _improve(tables[k], squares[k], seen[k], rows[:, step], outcomes[k][step])
        weight = np.concatenate(seen)
        if not weight.any():
            return
        change = np.concatenate((tables[0] - start.classes, tables[1] - start.groups))
        branch = int(weight.sum()) % BRANCHES
        for chunk, lo in enumerate(range(0, len(weight), CHUNK_ROWS)):
            yield _packed(branch, chunk, weight[lo : lo + CHUNK_ROWS], change[lo : lo + CHUNK_ROWS])

    parts = _averaged(texts.select("text").mapInArrow(improved, _CHANGES_DDL), "branch", "chunk")
    rows = _averaged(parts.withColumn("branch", F.lit(0)), "chunk").toArrow()
    weights = np.concatenate((start.classes, start.groups))
    for chunk, change in zip(rows.column("chunk").to_pylist(), rows.column("change").to_pylist()):
        weights[chunk * CHUNK_ROWS : (chunk + 1) * CHUNK_ROWS] += np.frombuffer(change, np.float16).reshape(-1, OUTCOMES)
    return Model(weights[:CLASS_ROWS], weights[CLASS_ROWS:])


def score_texts(rows: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of those for which ``held_out`` is false.

    Returns ``id, held_out, n_tokens, n_known`` (seen in training), ``train_tokens, base_score`` (each token by
    its own count) and ``score``, both as log10 of the text's probability.
    """
    spark = rows.sparkSession
    texts = rows.select(
        named(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(named(text_col).cast("string"), F.lit("")).alias("text")
    )
    training = texts.where(~F.col("held_out"))
    counts = staged(spark, count_words(training), "word-counts")
    per_leaf = counts.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    leaf_places = np.ones(OUTCOMES * OUTCOMES)
    for leaf, n, words in per_leaf:
        leaf_places[leaf] += n + words
    log_places = np.log10(leaf_places)
    train_tokens, places = sum(r["n"] for r in per_leaf), sum(r["n"] + r["words"] for r in per_leaf) + 1
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "n").toArrow()
    order = np.argsort(top.column("word").to_numpy())
    frequent, log_count = top.column("word").to_numpy()[order], np.log10(top.column("n").to_numpy()[order] + 1)
    model = train(training.coalesce(max(1, train_tokens // TASK_TOKENS)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, t in _token_batches(batches):
            word, begin = t.word.view(np.int64), t.at[:-1]
            place = np.minimum(np.searchsorted(frequent, word), max(len(frequent) - 1, 0))
            common = frequent[place] == word if len(frequent) else np.zeros(len(word), bool)
            by_count = np.where(common, log_count[place], 0) if len(frequent) else np.zeros(len(word))
            in_context = model.log_probabilities(t) / np.log(10) - log_places[t.leaf]
            rare = np.concatenate(([0], np.cumsum(~common)))[t.at]
            columns = {
                "id": part.column("id"),
                "held_out": part.column("held_out"),
                "n_tokens": np.diff(t.at),
                "known": np.add.reduceat(common.astype(np.int64), begin),
                "by_count": np.add.reduceat(by_count, begin),
                "in_context": np.add.reduceat(in_context, begin),
                "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(word[~common])),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "id long, held_out boolean, n_tokens long, known long, by_count double, in_context double, rare array<long>"
    # The number of a row is stored with it, as ids can repeat.
    first = staged(spark, texts.mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = first.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rest = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    by_count = F.col("by_count") + F.coalesce("rest", F.lit(0.0))
    return first.drop("rare").join(rest, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (by_count - F.col("n_tokens") * float(np.log10(places))).alias("base_score"), (by_count + F.col("in_context")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them, chosen by a hash of the id, is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")
