"""Compress vectors to short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Components become whole numbers, so codebooks and errors are exact sums that don't depend on how the rows are
spread. Codebooks are fitted by alternating assignment and averaging over all rows; only sums per entry leave
a task.

The nearest entry is found by Orchard's search. Every entry has a list of the others by distance. The search walks
the list of the best entry so far, jumps to the list of an entry that is nearer, skips entries it has met, and
stops at one more than twice as far from the best entry as the vector is: nothing behind it can be nearer.

Rows whose vector is null, or holds null or non-finite components, are dropped. Scaled components beyond
``LARGEST`` count as that. Vectors of each length have codebooks of their own; a length that doesn't divide into
equal parts has longer ones first. Rows that repeat an id are coded like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.spread import attached
from cellflow.llm.words import named
from cellflow.sources.catalog import read_table, staged

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
LARGEST = 1 << 24


@dataclass
class Codebook:
    """Entries of one part. Row k of ``others`` lists the other entries by distance from entry k.

    Row k of ``reach`` holds, for each of them, the squared distance up to which the search must go on.
    """

    entries: np.ndarray
    others: np.ndarray
    reach: np.ndarray

    @staticmethod
    def of(entries: np.ndarray) -> Codebook:
        apart = _squared(entries[:, None] - entries[None])
        order = np.argsort(apart, axis=1, kind="stable")
        others = order[order != np.arange(len(entries))[:, None]].reshape(len(entries), -1)
        # "Not more than twice as far" is 4 * near >= apart, here without a product that could overflow.
        return Codebook(entries, others, (np.take_along_axis(apart, others, 1) - 1) >> 2)


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def nearest(points: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, of equal ones the first, and its squared distance."""
    best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    distance = _squared(points - book.entries[0])
    met = np.zeros((len(points), len(book.entries)), bool)
    met[:, 0] = True
    searching = np.arange(len(points) if book.others.shape[1] else 0)
    while len(searching):
        at, step = best[searching], place[searching]
        going = distance[searching] > book.reach[at, step]
        searching, entry = searching[going], book.others[at[going], step[going]]
        place[searching] += 1
        new = ~met[searching, entry]
        rows, entry = searching[new], entry[new]
        met[rows, entry] = True
        d = _squared(points[rows] - book.entries[entry])
        nearer = (d < distance[rows]) | ((d == distance[rows]) & (entry < best[rows]))
        rows, entry = rows[nearer], entry[nearer]
        best[rows], distance[rows], place[rows] = entry, d[nearer], 0
        searching = searching[place[searching] < book.others.shape[1]]
    return best, distance


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id, label`` (as text that tells null apart), ``size`` and ``vector`` (packed 64-bit whole numbers)."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = np.clip(np.floor(lists.flatten().to_numpy(zero_copy_only=False) * SCALE), -LARGEST, LARGEST).astype(np.int64)
            at = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
            packed = pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(np.diff(at), pa.int32()), packed], ["id", "label", "size", "vector"])

    vector = named(vector_col).cast("array<double>")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    chosen = rows.where(vector.isNotNull() & finite).select(
        named(id_col).cast("long").alias("id"), F.to_json(F.struct(named(label_col).alias("label"))).alias("label"), vector.alias("vector")
    )
    return chosen.mapInArrow(scaled, "id long, label string, size int, vector binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _coded(batch: pa.RecordBatch, books: dict[int, list[Codebook]]) -> Iterator[tuple[int, np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each vector length and part: (length, rows, part, points, nearest entries, squared distances)."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        vectors = _matrix(batch.column("vector").take(pa.array(own)))
        for part, points in enumerate(np.array_split(vectors, PARTS, axis=1)):
            yield size, own, part, points, *nearest(points, books[size][part])


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> dict[int, list[Codebook]]:
    """Codebooks of every part, by vector length. They start as the vectors with the smallest ids.

    Each round assigns all parts and replaces every entry by the mean of its parts, rounded down; an entry
    without parts stays.
    """
    books = {}
    for (size,) in vectors.select("size").distinct().collect():
        first = vectors.where(F.col("size") == size).orderBy("id", "vector").limit(entries).select("vector").toArrow()
        start = _matrix(first.column("vector").combine_chunks())
        books[size] = [Codebook.of(part) for part in np.array_split(start, PARTS, axis=1)]

    for _ in range(rounds):
        current = books

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for size, _, part, points, entry, _ in _coded(batch, current):
                    used, group, count = np.unique(entry, return_inverse=True, return_counts=True)
                    sums = np.zeros((len(used), points.shape[1]), np.int64)
                    np.add.at(sums, group, points)
                    keys = {"size": [size] * len(used), "part": [part] * len(used), "entry": used, "n": count}
                    yield pa.RecordBatch.from_pydict({**keys, "sums": sums.tolist()}, schema)

        schema = pa.schema([("size", pa.int32()), ("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
        partial = vectors.mapInArrow(summed, "size int, part int, entry int, n long, sums array<long>")
        single = partial.select("size", "part", "entry", "n", F.posexplode("sums").alias("place", "value"))
        totals = single.groupBy("size", "part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("total")).collect()
        moved = {size: [book.entries.copy() for book in parts] for size, parts in books.items()}
        for row in totals:
            moved[row["size"]][row["part"]][row["entry"], row["place"]] = row["total"] // row["n"]
        books = {size: [Codebook.of(part) for part in parts] for size, parts in moved.items()}
    return books


def encode_vectors(vectors: DataFrame, books: dict[int, list[Codebook]]) -> DataFrame:
    """``id, label, size, code`` (two hex digits a part) and ``error`` (squared distances summed over parts)."""
    digits = np.array([f"{k:02x}" for k in range(256)])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, errors = np.zeros((len(batch), PARTS), np.int64), np.zeros(len(batch), np.int64)
            for _, rows, part, _, entry, distance in _coded(batch, books):
                entries[rows, part] = entry
                errors[rows] += distance
            codes = ["".join(row) for row in digits[entries].tolist()]
            columns = [*(batch.column(c) for c in ("id", "label", "size")), pa.array(codes, pa.string()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "size", "code", "error"])

    return vectors.mapInArrow(encoded, "id long, label string, size int, code string, error long")


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of its label, and a digest of the codebooks."""
    vectors = staged(spark, whole_vectors(read_table(spark, tables_dir, "embeddings")), "whole-vectors")
    books = fit_codebooks(vectors)
    codes = staged(spark, encode_vectors(vectors, books), "vector-codes")
    per_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digests = spark.createDataFrame([(size, codebook_digest(parts)) for size, parts in books.items()], "size int, codebooks_sha256 string")
    # One label can have most of the rows.
    return attached(codes, per_label, "label", "id").join(F.broadcast(digests), "size").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256"
    )
