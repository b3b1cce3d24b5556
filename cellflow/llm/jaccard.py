"""Join documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

Candidates come from a forest of MinHash tries. A signature gives each document one label per tree, a
sequence of minimum hashes, and the sorted labels of a tree are its trie. Documents are compared with those
that share their longest prefix first. The prefix is then shortened hash by hash, down to the length at which
the trees together find pairs of the least similarity with the target recall. Documents that longer
prefixes have already brought into one group are not compared again.
Candidates whose signatures agree well enough are gathered in groups, and within these the shingle
sets themselves are compared, all pairs of each group, so every link is exact.

Documents with equal sets form one class, compared once and counted as often as it occurs. A document
without words (null, empty or only punctuation) links with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.spread import attached, components, in_blocks, local_roots, map_runs, pairs_once
from cellflow.llm.words import find_words, shingles, slices, texts_by_id
from cellflow.sources.catalog import read_table, staged

LEAST_SIMILARITY = 0.8
TARGET_RECALL = 0.999
TREES = 16
LABEL_HASHES = 8
_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 1 << 32, TREES * LABEL_HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(1, 1 << 32, TREES * LABEL_HASHES, dtype=np.uint64).astype(np.uint32)


def prefix_length(similarity: float, recall: float = TARGET_RECALL, trees: int = TREES, longest: int = LABEL_HASHES) -> int:
    """Where shortening ends: the longest prefix with which the trees find a pair of this similarity with this recall."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def minhashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Minimum of every hash function over the shingles of each text; all texts have shingles."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, len(_FACTORS)), np.uint32)
    for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        out[:, k] = np.minimum.reduceat(low * factor ^ offset, offsets[:-1])
    return out


def set_id(shingle_set: np.ndarray) -> int:
    """A 64-bit id of a sorted set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingle_set.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_sets(docs: DataFrame, similarity: float = LEAST_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, node (null without words), signature (one byte per hash), prefixes (one per tree)."""
    length = prefix_length(similarity)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts):
                hashes, at = shingles(find_words(texts[lo:hi]))
                full = np.flatnonzero(np.diff(at))
                node, signature, prefixes = [None] * (hi - lo), [None] * (hi - lo), [None] * (hi - lo)
                if len(full):
                    least = minhashes(hashes, np.append(at[full], at[-1]))
                    labels = least.reshape(len(full), TREES, LABEL_HASHES)[:, :, :length]
                    keys = np.zeros((len(full), TREES), np.uint64)
                    for k in range(length):
                        keys = (keys ^ labels[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                        keys ^= keys >> np.uint64(29)
                    for i, row in enumerate(full.tolist()):
                        node[row] = set_id(np.unique(hashes[at[row] : at[row + 1]]))
                        signature[row] = least[i].astype(np.uint8).tobytes()
                        prefixes[row] = keys[i].view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"id": batch.column("id")[lo:hi], "node": pa.array(node, pa.int64()), "signature": pa.array(signature, pa.binary()), "prefixes": pa.array(prefixes, pa.list_(pa.int64()))}
                )

    return texts_by_id(docs, id_col, text_col).mapInArrow(signed, "id long, node long, signature binary, prefixes array<long>")


def _candidates(similarity: float):
    """Searches the part of a tree below one prefix; leaves a star around each group of documents."""
    # Signatures of a similar pair agree in fewer hashes than this once in some 30,000 times.
    n = TREES * LABEL_HASHES
    least = np.floor(n * similarity - 4 * np.sqrt(n * similarity * (1 - similarity)))
    shortest = prefix_length(similarity)

    def compare(run: pa.Table) -> pa.RecordBatch | None:
        node, tree = run.column("node").to_numpy(), run.column("tree")[0].as_py()
        signatures = np.frombuffer(b"".join(run.column("signature").to_pylist()), np.uint8).reshape(len(node), -1)
        if len(node) == 2:
            near = (signatures[0] == signatures[1]).sum() >= least
            return pa.RecordBatch.from_pydict({"a": node[1:], "b": node[:1]}) if near else None
        own = slice(tree * LABEL_HASHES, (tree + 1) * LABEL_HASHES)
        order = np.lexsort(signatures[:, own].T[::-1])
        node, signatures, run = node[order], signatures[order], run.select(["block", "across"]).take(order)
        differ = signatures[1:, own] != signatures[:-1, own]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), LABEL_HASHES)

        rows = np.arange(len(node))
        root, end = rows.copy(), rows + 1
        for length in range(LABEL_HASHES, shortest - 1, -1):
            # Rows up to ``compared`` share a longer prefix; those from there to ``end`` share one of this length.
            compared, cuts = end, np.append(np.flatnonzero(shared < length) + 1, len(node))
            end = cuts[np.searchsorted(cuts, rows, "right")]
            for i in np.flatnonzero(compared < end).tolist():
                j = rows[compared[i] : end[i]]
                j = j[root[j] != root[i]]
                j = j[(signatures[j] == signatures[i]).sum(axis=1) >= least]
                j = j[pairs_once(np.full(len(j), i), j, run)] if len(j) else j
                if len(j):
                    joined = np.isin(root, root[np.append(j, i)])
                    root[joined] = root[joined].min()
        moved = root != rows
        return pa.RecordBatch.from_pydict({"a": node[moved], "b": node[root[moved]]})

    return compare


def _exact_links(similarity: float):
    """Compares the shingle sets of one group: links of each, and a star around each component."""

    def compare(run: pa.Table) -> pa.RecordBatch | None:
        node, copies = (run.column(c).to_numpy() for c in ("node", "copies"))
        sets = [np.frombuffer(raw, np.uint64) for raw in run.column("shingles").to_pylist()]
        sizes = np.array(list(map(len, sets)))
        _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(node)), sizes)
        shared = often[column] > 1
        new = np.cumsum(often > 1) - 1
        row, column = row[shared], new[column[shared]]
        common = np.zeros((len(node), len(node)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (lo, lo + 4096))
            held = np.zeros((len(node), 4096), np.float32)
            held[row[a:b], column[a:b] - lo] = 1
            common += held @ held.T
        together = sizes[:, None] + sizes - common
        i, j = np.nonzero(np.triu(common >= similarity * together - 1e-6, 1))
        ours = pairs_once(i, j, run)
        i, j = i[ours], j[ours]
        if not len(i):
            return None
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        root = local_roots(len(node), i, j)
        use = np.unique(np.concatenate((i, j)))
        return pa.RecordBatch.from_pydict({"a": node[use], "b": node[root[use]], "links": links[use].astype(np.int64)})

    return compare


def _packed_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for lo, hi in slices(texts):
            hashes, at = shingles(find_words(texts[lo:hi]))
            sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
            found = pa.array([set_id(s) for s in sets], pa.int64())
            part = batch.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), found, part.column("group"), part.column("copies"), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "found", "group", "copies", "shingles"],
            )


def similar_documents(docs: DataFrame, similarity: float = LEAST_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, class_id (smallest id reachable by links) and n_links (other rows linked directly)."""
    spark = docs.sparkSession
    signed = staged(spark, shingle_sets(docs, similarity, id_col, text_col), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"), F.min("signature").alias("signature"), F.min("prefixes").alias("prefixes"))
    nodes = staged(spark, nodes, "signature-nodes")

    below = nodes.select("node", "signature", F.posexplode("prefixes").alias("tree", "prefix")).select("node", "signature", "tree", F.xxhash64("tree", "prefix").alias("subtree"))
    pairs = map_runs(in_blocks(below, "subtree", "node"), _candidates(similarity), "a long, b long")
    groups = components(pairs, "candidate-groups").withColumnsRenamed({"id": "node", "root": "group"})

    members = groups.join(nodes.select("node", "least_id", "copies"), "node")
    texts = texts_by_id(docs, id_col, text_col).join(members.withColumnRenamed("least_id", "id"), "id")
    sets = texts.select("node", "group", "copies", "text").mapInArrow(_packed_shingles, "node long, found long, group long, copies long, shingles binary")
    # Rows that repeat an id can bring another text, or the same one again.
    sets = staged(spark, sets.where("node = found").drop("found"), "shingle-sets").dropDuplicates(["node"])
    found = staged(spark, map_runs(in_blocks(sets, "group", "node"), _exact_links(similarity), "a long, b long, links long"), "similar-links")

    roots = components(found.select("a", "b"), "similar-classes").withColumnRenamed("id", "node")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "least_id", "copies").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    class_ids = linked.groupBy("root").agg(F.min("least_id").alias("class_id"))
    known = attached(linked, class_ids, "root", "node").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return attached(signed.select("id", "node"), known, "node", "id").select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of similar documents, with the number of similar ones for each."""
    return similar_documents(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
