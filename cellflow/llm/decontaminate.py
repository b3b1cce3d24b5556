"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has little Jaccard similarity with it, so both sides are cut to
size. Items are partitioned by their number of shingles, in powers of two, and for each partition every
document is read through overlapping windows just long enough for its items. A window and an item that
share a minimum hash are a candidate, and candidates are verified exactly: at least 0.8 of the item's
word shingles must occur in the document.

Items of up to ``STEP`` shingles have windows of a single shingle, where a shared minimum hash is the
shingle itself. Each is listed under just enough of its shingles that no document with 0.8 of them lacks
all of these, so none is missed.

* An item of fewer than five words is one shingle of its own length. It is found in every document that has
  these words in a row. An item without words is never found.
* Items that repeat a text are each reported; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import SHINGLE_WORDS, Words, find_words, named, shingles, texts_by_id, with_text_columns
from cellflow.sources.catalog import read_table

LEAST_CONTAINED = 0.8
#: An item that is contained so far shares a third of its window at least: 24 hashes miss it once in 15,000 times.
HASHES = 24
#: Windows begin at every so many shingles.
STEP = 8
#: Items, and bytes of their texts, sent to the executors at a time; a larger benchmark takes several passes.
ITEM_BLOCK, ITEM_BYTES = 20_000, 32 << 20
_rng = np.random.default_rng(17)
_FACTORS = _rng.integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)


class ItemIndex:
    """Minimum hashes of items, by size partition and hash function, and single shingles of short items.

    ``words`` counts the words of each item. Those with fewer than a shingle are kept by their length.
    """

    def __init__(self, ids: list[int], sets: list[np.ndarray], words: list[int]):
        self.ids, self.sets = ids, sets
        self.phrases = {}
        below = np.array([min(n, SHINGLE_WORDS) for n in words], np.int64)
        for size in np.unique(below[below < SHINGLE_WORDS]).tolist():
            items = np.flatnonzero(below == size)
            phrase = np.array([sets[i][0] for i in items], np.uint64)
            order = np.argsort(phrase, kind="stable")
            self.phrases[size] = phrase[order], items[order]
        partition = np.array([max(0, int(np.ceil(np.log2(len(s) / STEP)))) for s in sets], np.int64)
        partition[below < SHINGLE_WORDS] = -1
        short = np.flatnonzero(partition == 0)
        listed = [sets[i][: len(sets[i]) - int(np.ceil(LEAST_CONTAINED * len(sets[i]) - 1e-9)) + 1] for i in short]
        single = np.concatenate([np.zeros(0, np.uint64), *listed])
        order = np.argsort(single, kind="stable")
        likely = np.zeros(1 << 20, dtype=bool)
        likely[single & np.uint64(0xFFFFF)] = True
        self.single = single[order], np.repeat(short, list(map(len, listed)))[order], likely
        low = [(s >> np.uint64(32)).astype(np.uint32) for s in sets]
        self.partitions = {}
        for p in np.unique(partition[partition > 0]).tolist():
            items = np.flatnonzero(partition == p)
            tables = []
            for factor, offset in zip(_FACTORS, _OFFSETS):
                least = np.array([(low[i] * factor ^ offset).min() for i in items], np.uint32)
                order = np.argsort(least, kind="stable")
                likely = np.zeros(1 << 16, dtype=bool)
                likely[least & 0xFFFF] = True
                tables.append((least[order], items[order], likely))
            self.partitions[p] = tables

    def found_phrases(self, words: Words) -> np.ndarray:
        """Distinct (text, item) pairs of the items shorter than a shingle and the texts that hold their words in a row."""
        found: list[np.ndarray] = []
        for size, (phrases, items) in self.phrases.items():
            hashes, offsets = shingles(words, size)
            at = np.flatnonzero(phrases[np.minimum(np.searchsorted(phrases, hashes), len(phrases) - 1)] == hashes)
            _matches(found, np.searchsorted(offsets, at, "right") - 1, hashes[at], phrases, items)
        return _distinct(found)

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs that share a minimum hash in some window."""
        found: list[np.ndarray] = []
        match = partial(_matches, found)
        values, items, likely = self.single
        at = np.flatnonzero(likely[hashes & np.uint64(0xFFFFF)]) if len(values) else np.zeros(0, np.int64)
        match(np.searchsorted(offsets, at, "right") - 1, hashes[at], values, items)
        if self.partitions:
            self._match_windows(hashes, offsets, match)
        return _distinct(found)

    def _match_windows(self, hashes: np.ndarray, offsets: np.ndarray, match: Callable[..., None]) -> None:
        counts = np.diff(offsets)
        steps = -(-counts // STEP)
        text = np.repeat(np.arange(len(counts)), steps)
        if not len(text):
            return
        first = np.concatenate(([0], np.cumsum(steps)))
        # Every step has STEP shingles; the last of a text repeats its last shingle.
        begin = (np.arange(len(text)) - first[text]) * STEP + offsets[text]
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        columns = [low[np.minimum(begin + k, offsets[text + 1] - 1)] for k in range(STEP)]
        ahead = {p: np.minimum(np.arange(len(text)) + (1 << p), first[text + 1] - 1) for p in range(max(self.partitions) + 1)}
        for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
            least = columns[0] * factor ^ offset
            for column in columns[1:]:
                np.minimum(least, column * factor ^ offset, out=least)
            span = least  # minima of 2**p steps
            for p in range(max(self.partitions) + 1):
                if p:
                    span = np.minimum(span, span[ahead[p - 1]])
                if p in self.partitions:
                    values, items, likely = self.partitions[p][k]
                    window = np.minimum(span, least[ahead[p]])  # one step more, as items begin anywhere
                    at = np.flatnonzero(likely[window & 0xFFFF])
                    match(text[at], window[at], values, items)


def _matches(found: list[np.ndarray], own: np.ndarray, wanted: np.ndarray, values: np.ndarray, items: np.ndarray) -> None:
    """Append (text, item) for every item whose value, of the sorted ``values``, is the one wanted for a text."""
    lo, hi = np.searchsorted(values, wanted, "left"), np.searchsorted(values, wanted, "right")
    hits = np.repeat(np.arange(len(own)), hi - lo)
    if len(hits):
        place = np.arange(len(hits)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[hits]
        found.append(np.stack((own[hits], items[place]), axis=1))


def _distinct(pairs: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)


def _item_sets(items: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column("text"))
            hashes, at = shingles(words)
            made = [np.unique(hashes[a:b]).tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "words": np.diff(words.offsets), "shingles": pa.array(made, pa.binary())})

    return items.mapInArrow(sets, "id long, words long, shingles binary").where(F.octet_length("shingles") > 0)


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", keep: list[str] | None = None, least_words: int = 1) -> DataFrame:
    """The rows with ``leaks``: an array of (item_id, n_shared, n_shingles), empty for a clean text.

    Items of fewer than ``least_words`` words are left out. A column named ``leaks`` is replaced.
    """
    sets = texts_by_id(items, item_id_col, item_text_col)
    count, size = sets.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // ITEM_BLOCK), -(-size // ITEM_BYTES))
    names = [name for name in (docs.columns if keep is None else keep) if name.lower() != "leaks"]
    # Later passes need the text again.
    passed = names if text_col in names or blocks == 1 else [*names, text_col]
    out = docs
    for block in range(blocks):
        own = _item_sets(sets.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)).where(F.col("words") >= least_words).orderBy("id").toArrow()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(own.column("id").to_pylist(), [np.frombuffer(s, np.uint64) for s in own.column("shingles").to_pylist()], own.column("words").to_pylist()))

        def leaks(texts: pa.Array, index=index) -> list[pa.Array]:
            found: list[list] = [[] for _ in range(len(texts))]
            if index.value.sets:
                words = find_words(texts)
                for text, item in index.value.found_phrases(words).tolist():
                    found[text].append({"item_id": index.value.ids[item], "n_shared": 1, "n_shingles": 1})
                hashes, at = shingles(words)
                known, held = -1, None
                for text, item in index.value.candidates(hashes, at).tolist():
                    if text != known:
                        known, held = text, np.unique(hashes[at[text] : at[text + 1]])
                    wanted = index.value.sets[item]
                    shared = int((held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted).sum())
                    if shared >= LEAST_CONTAINED * len(wanted) - 1e-9:
                        found[text].append({"item_id": index.value.ids[item], "n_shared": shared, "n_shingles": len(wanted)})
            return [pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("n_shared", pa.int32()), ("n_shingles", pa.int32())])))]

        before = f"_leaks{block}"
        if block:
            out = out.withColumnRenamed("leaks", before)
        out = with_text_columns(out, text_col, "leaks array<struct<item_id:bigint,n_shared:int,n_shingles:int>>", leaks, [*passed, before] if block else passed)
        if block:
            out = out.withColumn("leaks", F.concat(before, "leaks")).drop(before)
    return out.select(*map(named, names), "leaks")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles found there."""
    docs = with_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return docs.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*", (F.col("leak.n_shared") / F.col("leak.n_shingles")).alias("containment"))
