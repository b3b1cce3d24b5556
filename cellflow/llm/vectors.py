"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits space again and again at the middle of a random direction. Vectors close to a split
go to both sides, so neighbours rarely part, and several trees find what one misses. Vectors
that share a leaf are compared exactly, in double precision, and the links are joined into components.

Vectors of each length have trees of their own, fitted on a sample of ``SAMPLE_ROWS`` of them, which fixes
directions and middles only; every vector passes through every tree of its length.

Vectors that are null or zero, or hold null or non-finite components, link with nothing, and vectors of
different lengths not with each other. Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.spread import attached, components, in_blocks, local_roots, map_runs, pairs_once
from cellflow.llm.words import named
from cellflow.sources.catalog import read_table, staged

LEAST_COSINE = 0.95
SAMPLE_ROWS = 10_000
TREES = 8
#: Vectors in a leaf, about.
LEAF_ROWS = 400
#: Vectors whose projection is so close to a split go to both sides, in units of the spread of projections.
OVERLAP = 0.12


@dataclass
class Tree:
    """A complete binary tree: node k has the children 2k+1 and 2k+2."""

    directions: np.ndarray
    middles: np.ndarray
    margins: np.ndarray
    depth: int


def fit_trees(sample: np.ndarray, rows: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 11) -> list[Tree]:
    """Trees deep enough that ``rows`` vectors fill leaves of about ``leaf_rows``."""
    depth = max(0, int(np.ceil(np.log2(max(rows, 1) / leaf_rows))))
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trees):
        # All nodes of a level share a direction, so a deep tree stays small.
        directions = rng.standard_normal((depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        middles, margins = [], []
        place = np.zeros(len(sample), np.int64)
        for level in range(depth):
            projected = sample @ directions[level]
            levels = min(level, 8)  # below, the sample is too thin for middles of their own
            part = place & ((1 << levels) - 1)
            middle = np.array([np.median(projected[part == k]) if (part == k).any() else np.median(projected) for k in range(1 << levels)])
            middles.append(middle)
            margins.append(OVERLAP * projected.std())
            place |= (projected > middle[part]).astype(np.int64) << level
        out.append(Tree(directions, middles, np.array(margins), depth))
    return out


def leaves(vectors: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that a vector reaches."""
    row, place = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level in range(tree.depth):
        middle = tree.middles[level]
        off = (vectors @ tree.directions[level])[row] - middle[place & (len(middle) - 1)]
        right, left = off > -tree.margins[level], off <= tree.margins[level]
        row, place = np.concatenate((row[left], row[right])), np.concatenate((place[left], place[right] | (1 << level)))
    return row, place


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, np.float32).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def can_link(vector_col: str) -> Column:
    """Whether a vector is neither null nor zero and all its components are numbers."""
    vector = named(vector_col).cast("array<float>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that can link; vector holds the components as packed 32-bit floats."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, np.float32).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": pa.array(vectors, pa.binary())})

    vector = named(vector_col).cast("array<float>")
    return rows.where(can_link(vector_col)).select(named(id_col).cast("long").alias("id"), vector.alias("vector")).mapInArrow(packed, "id long, vector binary")


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """Per row: id, n_links (other rows linked directly) and component_id (smallest id reachable)."""
    spark = rows.sparkSession
    usable = staged(spark, usable_vectors(rows, id_col, vector_col).withColumn("node", F.xxhash64("vector")), "vectors")
    # Equal vectors are one node with a weight.
    nodes = staged(spark, usable.groupBy("node").agg(F.min("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least_id")), "vector-nodes")
    sizes = nodes.groupBy(F.octet_length("vector").alias("size")).count().where(F.col("count") > LEAF_ROWS).collect()
    id_ = named(id_col).cast("long")
    alone = rows.where(~can_link(vector_col)).select(id_.alias("id"), F.lit(0).cast("long").alias("n_links"), id_.alias("component_id"))
    forests = {}
    for size, count in sizes:
        sample = nodes.where(F.octet_length("vector") == size).orderBy("node").limit(SAMPLE_ROWS).select("vector").toArrow()
        forests[size] = fit_trees(_unit(_matrix(sample.column("vector"))), count)
    # The few vectors of a rare length share one leaf.
    single = fit_trees(np.zeros((0, 1)), 0, trees=1)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            length = pc.binary_length(batch.column("vector")).to_numpy()
            reached, keys = [], []
            for size in np.unique(length).tolist():
                own = np.flatnonzero(length == size)
                vectors = _unit(_matrix(batch.column("vector").take(pa.array(own))))
                for t, tree in enumerate(forests.get(size, single)):
                    row, place = leaves(vectors, tree)
                    reached.append(own[row])
                    keys.append((size << 32) | (place << 8) | t)
            row, leaf = np.concatenate(reached), np.concatenate(keys)
            order = np.lexsort((leaf, row))
            at = np.searchsorted(row[order], np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(leaf[order], pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "leaves"])

    inside = staged(spark, nodes.select("node", "vector", "copies").mapInArrow(placed, "node long, vector binary, copies long, leaves array<long>"), "vector-leaves")

    def compare(run: pa.Table) -> pa.RecordBatch | None:
        vectors = _unit(_matrix(run.column("vector")))
        copies, node = (run.column(c).to_numpy() for c in ("copies", "node"))
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
        ours = pairs_once(i, j, run)
        i, j = i[ours], j[ours]
        if not len(i):
            return None
        use = np.unique(np.concatenate((i, j)))
        # A pair that shares several leaves counts in the first of them.
        leaf = int(run.column("leaf")[0].as_py())
        lists = run.column("leaves").combine_chunks().take(pa.array(use))
        row, other = np.repeat(np.arange(len(use)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        earlier = other < leaf
        kinds, column = np.unique(other[earlier], return_inverse=True)
        member = np.zeros((len(use), len(kinds)), np.float32)
        member[row[earlier], column] = 1
        counted = (member @ member.T)[np.searchsorted(use, i), np.searchsorted(use, j)] == 0
        links = np.bincount(i[counted], copies[j[counted]], len(node)) + np.bincount(j[counted], copies[i[counted]], len(node))
        root = local_roots(len(node), i, j)
        return pa.RecordBatch.from_pydict({"a": node[use], "b": node[root[use]], "links": links[use].astype(np.int64)})

    spread = in_blocks(inside.withColumn("leaf", F.explode("leaves")), "leaf", "node")
    found = staged(spark, map_runs(spread, compare, "a long, b long, links long"), "vector-links")
    roots = components(found.select("a", "b"), "vector-components")
    linked = nodes.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    linked = linked.join(roots.withColumnRenamed("id", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least_id = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # A component can hold most nodes, and a node most rows.
    known = attached(linked, least_id, "root", "node").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return attached(usable.select("id", "node"), known, "node", "id").select("id", "n_links", "component_id").union(alone)


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_vectors(read_table(spark, tables_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
