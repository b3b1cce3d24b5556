"""Words and word shingles of whole texts as 64-bit hashes, computed batch by batch.

A word is a run of ASCII letters, digits, underscores and non-ASCII characters of the lower-cased
text. A shingle is a run of ``size`` words; a text with fewer words has one shingle of all of them,
a text without words has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHINGLE_WORDS = 5
#: Texts are hashed in slices of so many bytes; the arrays for one take some hundred times that.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all of them."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of several texts; those of text i are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # first byte of each word within ``data``
    ends: np.ndarray  # the byte after each word
    sums: np.ndarray  # running sums that give the hash of any run of bytes
    data: np.ndarray  # lower-cased UTF-8 bytes of all texts
    text_offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts after one another, and where each begins."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, places, data = texts.buffers()
    at = np.frombuffer(places, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return held, at - at[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``most`` bytes together; a longer text is a range of its own."""
    _, at = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, side="right")) - 1)
        yield lo, hi
        lo = hi


def find_words(texts: pa.Array) -> Words:
    data, at = text_bytes(pc.utf8_lower(texts))
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64), none, none, np.zeros(1, np.uint64), data, at)
    inside = _IS_WORD[data]
    before = np.concatenate(([False], inside[:-1]))
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data))[: len(data)], dtype=np.uint64)))
    return Words(run_hashes(sums, starts, ends), np.searchsorted(starts, at), starts, ends, sums, data, at)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over bytes, from which :func:`run_hashes` takes the hash of any run of them."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data))[: len(data)], dtype=np.uint64)))


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes from ``starts`` to before ``ends``; equal runs have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, and where those of each text begin."""
    h, at = words.hashes, words.offsets
    counts = np.diff(at)
    made = np.maximum(counts - size + 1, counts > 0)
    offsets = np.concatenate(([0], np.cumsum(made)))
    if not len(h):
        return np.zeros(0, np.uint64), offsets
    padded = np.concatenate((h, np.zeros(size - 1, np.uint64)))
    joined = np.zeros(len(h), np.uint64)
    for k in range(size):
        joined += padded[k : k + len(h)] * _PLACES[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        joined[at[i]] = (h[at[i] : at[i + 1]] * _PLACES[: counts[i]]).sum(dtype=np.uint64)
    first = np.repeat(at[:-1] - offsets[:-1], made)
    return mixed(joined[first + np.arange(offsets[-1])]), offsets


def texts_by_id(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``id`` and ``text`` of the rows; a null text counts as empty."""
    return df.select(named(id_col).cast("long").alias("id"), F.coalesce(named(text_col).cast("string"), F.lit("")).alias("text"))


def named(column: str) -> Column:
    """The column of exactly this name, also when it holds dots or backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def with_text_columns(df: DataFrame, text_col: str, added: str, compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """The rows with columns that ``compute`` makes from slices of their texts; a null text counts as empty.

    ``added`` is the schema of the new columns, which replace any of the same name. ``keep`` names the
    columns to return beside them, by default all.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [name for name in (df.columns if keep is None else keep) if name.lower() not in taken]
    out = StructType([df.schema[name] for name in kept] + new.fields)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).fill_null("")
            for lo, hi in slices(texts):
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns[: len(kept)], *compute(texts[lo:hi])], out.names)

    return df.select(*map(named, kept), named(text_col).cast("string").alias("_text")).mapInArrow(computed, out)
