"""Remove passages that an earlier document already has, by a depth-limited radix sort of suffixes.

A byte is removed if it lies in a string of 50 bytes that also starts in a document with a smaller id.
Suffixes are sorted only as deep as those 50 bytes, in passes from the most significant digit on, and a
group that is down to one document leaves the sort.

Sorting every suffix would move many times the corpus, so runs of neighbouring suffixes enter together.
The first digit of a suffix is the smallest hash of any 24 bytes within its 50; it is the same wherever
these occur, and neighbours mostly share it. The second digit is the run's whole text. Runs equal in
both hold the same suffixes, so a task that has read a run in an earlier document marks it at once and doesn't
send it to the sort: of a passage that most documents share, each task sends a few runs. Only where runs share the first digit and differ in the second, at the ends
of repeated passages, a third pass compares the single strings of 50 bytes. Where very many runs share a first
digit, as at the ends of a passage that most documents have, these strings are dealt by their own hashes, so no
task gets them all, and each bucket of documents sends a string it has read before only once.

* A null text counts as empty. Matches never cross documents.
* Rows with equal ids don't remove each other's bytes; a row with a null id removes and loses nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.spread import map_runs
from cellflow.llm.words import _BASE, _BASE_INVERSE, _BYTE_CODES, mixed, named, powers, run_hashes, running_sums, slices, text_bytes, texts_by_id
from cellflow.sources.catalog import read_table, staged

LENGTH = 50
DIGIT = 24
#: Suffixes in a run at most, so the lower bits of a 32-bit mask tell which are removed.
RUN = 31
#: Open runs with one first digit, beyond which their strings are dealt one by one.
MANY_RUNS = 10_000
#: Bytes of text whose runs are sorted together.
GROUP_BYTES = 12 << 20


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def suffix_runs(data: np.ndarray, at: np.ndarray, length: int = LENGTH, digit: int = DIGIT):
    """(text, start, count, first, second) of the runs of suffixes of each text, in order.

    A run has ``count`` suffixes from byte ``start`` on; ``first`` and ``second`` are its digits.
    """
    n = len(data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers(_BASE, n)[:n], dtype=np.uint64)))
    grams = mixed((sums[digit:] - sums[:-digit]) * powers(_BASE_INVERSE, n + 1)[: n - digit + 1])
    first = _smallest_ahead(grams, length - digit + 1)
    inside = np.zeros(len(first) + 1, np.int8)
    sizes = np.diff(at)
    full = sizes >= length
    np.add.at(inside, at[:-1][full], 1)
    np.add.at(inside, at[1:][full] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    begins = inside.copy()
    begins[1:] &= (first[1:] != first[:-1]) | ~inside[:-1]
    begins[at[:-1][full]] = True
    start = np.flatnonzero(begins)
    if not len(start):
        return start, start, start, start.astype(np.uint64), start.astype(np.uint64)
    text = np.searchsorted(at, start, side="right") - 1
    last = np.minimum(np.append(start[1:], n), at[text + 1] - length + 1)
    pieces = -(-(last - start) // RUN)
    if (pieces > 1).any():
        own = np.repeat(np.arange(len(start)), pieces)
        start = start[own] + RUN * (np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        text, last = text[own], np.minimum(last[own], start + RUN)
    return text, start, last - start, first[start], run_hashes(sums, start, last - 1 + length)


def _first_numbers(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The number of each text's first run. It comes from the text, which tells texts of one id apart."""
    return np.array([zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])], np.uint32)


#: What the sort needs of a run. 48 bits of the second digit tell apart runs that share the first.
_PARTS = {"first": np.uint32, "second": np.uint32, "more": np.uint16, "doc": np.int64, "number": np.uint32, "known": np.bool_}
_PLACE = np.uint64(0x9FB21C651E98DF25)


#: Runs seen in several documents that a task remembers. Beyond that, it forgets them all.
REMEMBERED = 1 << 20


class _Seen:
    """The smallest document that a task has read each of its frequent runs in."""

    def __init__(self):
        self.run, self.doc = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def known(self, run: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether an earlier document, among those given or read before, has the same run."""
        order = np.lexsort((doc, run))
        ranked, own = run[order], doc[order]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        least = own[new]
        place = np.searchsorted(self.run, ranked[new])
        place[place == len(self.run)] = 0
        met = self.run[place] == ranked[new] if len(self.run) else np.zeros(len(least), bool)
        least[met] = np.minimum(least[met], self.doc[place[met]])
        out = np.zeros(len(run), bool)
        out[order] = own > least[np.cumsum(new) - 1]
        # Only runs of several documents are worth remembering.
        self.doc[place[met]] = least[met]
        several = np.logical_or.reduceat(out[order], np.flatnonzero(new)) & ~met
        if len(self.run) + several.sum() > REMEMBERED:
            self.run, self.doc = self.run[:0], self.doc[:0]
        runs, docs = np.concatenate((self.run, ranked[new][several])), np.concatenate((self.doc, least[several]))
        order = np.argsort(runs, kind="stable")
        self.run, self.doc = runs[order], docs[order]
        return out


def _packed_runs(groups: int):
    """Runs of a slice of texts, dealt to groups by their first digit and packed.

    Runs already known from an earlier document need no sort; they are dealt by document, marked as ``known``.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(zero_copy_only=False), batch.column("text")
            for lo, hi in slices(texts):
                data, at = text_bytes(texts[lo:hi])
                text, _, _, first, second = suffix_runs(data, at)
                if not len(text):
                    continue
                known = seen.known(mixed(first + second * _PLACE), ids[lo:hi][text])
                group = np.where(known, ids[lo:hi][text].astype(np.uint64), first >> np.uint64(32)) % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                bounds = np.searchsorted(group[order], np.arange(groups + 1))
                number = _first_numbers(data, at)[text] + (np.arange(len(text)) - np.searchsorted(text, text)).astype(np.uint32)
                columns = {"first": first, "second": second, "more": second >> np.uint64(32), "doc": ids[lo:hi][text], "number": number, "known": known}
                full = np.flatnonzero(np.diff(bounds))
                out = {"run": pa.array(full, pa.int64())}
                for name, kind in _PARTS.items():
                    values = columns[name].astype(kind)[order]
                    out[name] = pa.array([values[bounds[g] : bounds[g + 1]].tobytes() for g in full], pa.binary())
                yield pa.RecordBatch.from_pydict(out)

    return packed


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


_FLAGS = "bucket long, docs binary, numbers binary, masks binary"


def _by_bucket(doc: np.ndarray, number: np.ndarray, mask: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket of documents: ids, run numbers and a mask for each."""
    bucket = np.mod(doc, buckets)
    order = np.argsort(bucket, kind="stable")
    full, at = np.unique(bucket[order], return_index=True)
    at = np.append(at, len(doc))
    columns = {"docs": doc[order], "numbers": number[order].astype(np.uint32), "masks": mask[order].astype(np.uint32)}
    packed = {name: pa.array([v[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()) for name, v in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(full, pa.int64()), **packed})


#: Masks: all suffixes of a run are removed, or its single suffixes must be compared, together or one by one.
ALL, OPEN, SINGLE = 0x7FFFFFFF, 0, 0x80000000


def _sort_runs(buckets: int, many: int):
    """First two digits: finds runs that an earlier document has, and those still open."""

    def sort(group: pa.Table) -> pa.RecordBatch | None:
        first, second, more, doc, number, done = (_joined(group, name, kind) for name, kind in _PARTS.items())
        known_doc, known_number = doc[done], number[done]
        first, second, more, doc, number = (values[~done] for values in (first, second, more, doc, number))
        if not len(first):
            return _by_bucket(known_doc, known_number, np.full(len(known_doc), ALL), buckets)
        second = second | more.astype(np.uint64) << np.uint64(32)
        order = np.lexsort((doc, second, first))
        first, second, doc, number = first[order], second[order], doc[order], number[order]
        new_first = np.concatenate(([True], first[1:] != first[:-1]))
        new_second = new_first | np.concatenate(([True], second[1:] != second[:-1]))
        known = doc > doc[new_second][np.cumsum(new_second) - 1]
        starts = np.flatnonzero(new_first)
        several = np.add.reduceat(new_second, starts, dtype=np.int64) > 1
        shared = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
        place = np.cumsum(new_first) - 1
        use = known | (several & shared)[place]
        crowded = np.add.reduceat(~known, starts, dtype=np.int64) > many
        still_open = np.where(crowded[place], SINGLE, OPEN)
        doc, number = np.concatenate((known_doc, doc[use])), np.concatenate((known_number, number[use]))
        mask = np.concatenate((np.full(len(known_doc), ALL), np.where(known, ALL, still_open)[use]))
        return _by_bucket(doc, number, mask, buckets) if len(doc) else None

    return sort


class _Flags:
    """Masks of the runs of some texts, looked up by document id and run number."""

    def __init__(self, flags: pa.Table):
        doc, number, mask = (_joined(flags, name, kind) for name, kind in (("docs", np.int64), ("numbers", np.uint32), ("masks", np.uint32)))
        order = np.argsort(doc, kind="stable")
        self.doc, self.number, self.mask = doc[order], number[order], mask[order]

    def of(self, doc: int | None, first_number: np.uint32, runs: int) -> tuple[np.ndarray, np.ndarray]:
        """(place among the text's runs, mask) of each flagged run of a text."""
        if doc is None:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        lo, hi = np.searchsorted(self.doc, (doc, doc + 1))
        place = (self.number[lo:hi] - first_number).astype(np.int64)
        return place[place < runs], self.mask[lo:hi][place < runs]


def _open_strings(groups: int):
    """The text of open runs, dealt to groups by their first digit, or string by string by their hashes.

    A single string known from an earlier document is sent without its text.
    """

    def strings(texts: pa.Table, flags: pa.Table) -> pa.Table:
        found, known, seen = [_PIECES.empty_table()], _Flags(flags), _Seen()
        ids, column = texts.column("id").to_pylist(), texts.column("text").combine_chunks()
        for lo, hi in slices(column):
            data, at = text_bytes(column[lo:hi])
            text, start, count, first, _ = suffix_runs(data, at)
            begin, numbers = np.searchsorted(text, np.arange(hi - lo + 1)), _first_numbers(data, at)
            runs, docs, masks = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
            for i, doc in enumerate(ids[lo:hi]):
                place, mask = known.of(doc, numbers[i], begin[i + 1] - begin[i])
                runs.append(begin[i] + place[mask != ALL])
                docs.append(np.full(len(runs[-1]), doc or 0))
                masks.append(mask[mask != ALL])
            run, doc, single = np.concatenate(runs), np.concatenate(docs), np.concatenate(masks) == SINGLE
            if single.any():
                found.append(one_by_one(data, run[single], doc[single], start, count, numbers[text] + (np.arange(len(text)) - begin[text]).astype(np.uint32), seen))
                run, doc = run[~single], doc[~single]
            pieces = [data[a:b].tobytes() for a, b in zip(start[run], start[run] + count[run] - 1 + LENGTH)]
            group = ((first[run] >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
            number = numbers[text[run]] + (run - begin[text[run]]).astype(np.uint32)
            found.append(pa.table([group, doc, number.astype(np.int64), np.zeros(len(run), np.int64), pa.array(pieces, pa.binary())], schema=_PIECES))
        return pa.concat_tables(found)

    def one_by_one(data: np.ndarray, run: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, number: np.ndarray, seen: _Seen) -> pa.Table:
        own = np.repeat(np.arange(len(run)), count[run])
        place = np.arange(len(own)) - np.repeat(np.cumsum(count[run]) - count[run], count[run])
        begin = start[run][own] + place
        hashes = run_hashes(running_sums(data), begin, begin + LENGTH)
        gone = seen.known(hashes, doc[own])
        group = (np.where(gone, doc[own].astype(np.uint64), hashes) % np.uint64(groups)).astype(np.int64)
        pieces = [b"" if known else data[a : a + LENGTH].tobytes() for a, known in zip(begin.tolist(), gone.tolist())]
        return pa.table([group, doc[own], number[run][own].astype(np.int64), place, pa.array(pieces, pa.binary())], schema=_PIECES)

    return strings


_PIECES = pa.schema([("run", pa.int64()), ("doc", pa.int64()), ("number", pa.int64()), ("place", pa.int64()), ("piece", pa.binary())])


def _sort_strings(buckets: int):
    """Last digit: which single strings of open runs an earlier document has."""

    def sort(group: pa.Table) -> pa.RecordBatch | None:
        doc, number, begin = (group.column(c).to_numpy() for c in ("doc", "number", "place"))
        data, at = text_bytes(group.column("piece").combine_chunks())
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data))[: len(data)], dtype=np.uint64)))
        gone_before = np.diff(at) == 0
        count = np.where(gone_before, 0, np.diff(at) - LENGTH + 1)
        row = np.repeat(np.arange(len(doc)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        strings = run_hashes(sums, at[row] + place, at[row] + place + LENGTH)
        order = np.lexsort((doc[row], strings))
        new = np.concatenate(([True], strings[order][1:] != strings[order][:-1]))[: len(order)]
        gone = order[doc[row][order] > doc[row][order][new][np.cumsum(new) - 1]]
        mask = np.bincount(row[gone], 2.0 ** place[gone], len(doc)).astype(np.uint64)
        mask = (mask | gone_before) << begin.astype(np.uint64)
        use = mask > 0
        return _by_bucket(doc[use], number[use], mask[use], buckets) if use.any() else None

    return sort


def _removed(start: np.ndarray, count: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """(start, end) of the maximal runs of bytes that the masked suffixes cover."""
    bit = np.arange(RUN)
    gone = (mask[:, None] >> bit.astype(np.uint32) & 1).astype(bool) & (bit < count[:, None])
    places = np.unique((start[:, None] + bit)[gone])
    if not len(places):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(places[1:] > places[:-1] + LENGTH)
    return np.stack((places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)] + LENGTH), axis=1)


_KEPT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary())])


def _without_removed(texts: pa.Table, flags: pa.Table) -> pa.Table:
    out, known = [_KEPT.empty_table()], _Flags(flags)
    ids, column = texts.column("id").to_pylist(), texts.column("text").combine_chunks()
    for lo, hi in slices(column):
        data, at = text_bytes(column[lo:hi])
        text, start, count, _, _ = suffix_runs(data, at)
        begin, numbers = np.searchsorted(text, np.arange(hi - lo + 1)), _first_numbers(data, at)
        spans, kept = [], []
        for i, doc in enumerate(ids[lo:hi]):
            place, mask = known.of(doc, numbers[i], begin[i + 1] - begin[i])
            run = begin[i] + place
            own = _removed(start[run], count[run], mask) - at[i]
            edges = [0, *own.ravel().tolist(), int(at[i + 1] - at[i])]
            kept.append(b"".join(data[at[i] + a : at[i] + b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            spans.append(own.tolist())
        out.append(pa.table([pa.array(ids[lo:hi], pa.int64()), np.diff(at), pa.array(spans, _KEPT.field("spans").type), pa.array(kept, pa.binary())], schema=_KEPT))
    return pa.concat_tables(out)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes, spans (start and end of each removed run of bytes) and kept, the other bytes."""
    size = docs.agg(F.sum(F.octet_length(named(text_col)))).first()[0] or 0
    groups = max(8, -(-size // GROUP_BYTES))
    buckets = groups | 1
    texts = texts_by_id(docs, id_col, text_col)
    runs = texts.where("id is not null").mapInArrow(_packed_runs(groups), "run long, first binary, second binary, more binary, doc binary, number binary, known binary")
    flags = staged(docs.sparkSession, map_runs(runs, _sort_runs(buckets, MANY_RUNS), _FLAGS, least_rows=1, partitions=groups), "repeated-runs")
    # Both passes over the texts read one exchange, so texts are shuffled once. The number of tasks grows with
    # the text, so that none of them does.
    bucketed = texts.withColumn("bucket", F.pmod(F.coalesce("id", F.xxhash64("text")), F.lit(buckets)).cast("long")).repartition(buckets, "bucket")
    strings = bucketed.groupBy("bucket").cogroup(flags.groupBy("bucket")).applyInArrow(_open_strings(groups), "run long, doc long, number long, place long, piece binary")
    ends = map_runs(strings, _sort_strings(buckets), _FLAGS, least_rows=1, partitions=groups)
    return bucketed.groupBy("bucket").cogroup(flags.union(ends).groupBy("bucket")).applyInArrow(_without_removed, "id long, n_bytes long, spans array<array<long>>, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
