"""Fill-in-the-middle training texts, cut from texts that are stored as seekable compressed frames.

A text is a row of zstandard frames that decompress on their own, with the units (a word and the white
space before it) and characters that end up to each frame's last byte. To cut a text at a unit, only the
frame that holds the cut is opened, and a text is read frame by frame in any order, so nothing needs a long
text whole after it is stored. The rearranged text is stored in the same way.

A null text counts as empty. An empty text, one that holds a marker and those not chosen stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from cellflow.llm.words import slices, text_bytes, texts_by_id
from cellflow.sources.catalog import read_table

#: Bytes of text in a frame.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Chosen texts of a hundred, and those of a hundred chosen ones whose suffix comes first.
CHOSEN, SUFFIX_FIRST = 50, 80
SEED = 42

FRAMES = "array<struct<bytes: long, units: long, chars: long, data: binary>>"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def unit_ends(data: np.ndarray, following: int | None) -> np.ndarray:
    """Where units end in a piece of text, counted in bytes; ``following`` is the next byte, None at the end.

    A unit ends after each word, and after white space that ends the text.
    """
    space = _SPACE[data]
    after = np.append(space[1:], True if following is None else _SPACE[following])
    ends = ~space & after
    if following is None and len(data):
        ends[-1] = True
    return np.flatnonzero(ends) + 1


def _chars(data: np.ndarray) -> int:
    """Characters that begin in a piece of UTF-8."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


@dataclass
class Frames:
    """A stored text. ``bytes``, ``units`` and ``chars`` count all that ends up to the end of each frame."""

    bytes: list[int] = field(default_factory=list)
    units: list[int] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    data: list[bytes] = field(default_factory=list)

    @staticmethod
    def of(pieces: Iterable[bytes], frame_bytes: int = FRAME_BYTES) -> Frames:
        """Store a text that arrives in pieces of any length."""
        out, held = Frames(), bytearray()
        pack = zstandard.ZstdCompressor(level=1).compress
        total = units = chars = 0

        def add(piece: bytes, following: int | None) -> None:
            nonlocal total, units, chars
            data = np.frombuffer(piece, np.uint8)
            total, units, chars = total + len(data), units + len(unit_ends(data, following)), chars + _chars(data)
            for counts, count in ((out.bytes, total), (out.units, units), (out.chars, chars)):
                counts.append(count)
            out.data.append(pack(piece))

        for piece in pieces:
            held += piece
            at = 0
            while len(held) - at > frame_bytes:
                add(bytes(held[at : at + frame_bytes]), held[at + frame_bytes])
                at += frame_bytes
            del held[:at]
        if held:
            add(bytes(held), None)
        return out

    @staticmethod
    def of_row(row: list[dict]) -> Frames:
        return Frames(*([frame[name] for frame in row] for name in ("bytes", "units", "chars", "data")))

    def row(self) -> list[dict]:
        frames = zip(self.bytes, self.units, self.chars, self.data)
        return [{"bytes": b, "units": u, "chars": c, "data": d} for b, u, c, d in frames]

    @property
    def size(self) -> tuple[int, int, int]:
        """Bytes, units and characters of the text."""
        return (self.bytes[-1], self.units[-1], self.chars[-1]) if self.data else (0, 0, 0)

    def frame(self, k: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.data[k])

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters before the cut after so many units; opens the frame that holds the cut."""
        if units <= 0:
            return 0, 0
        k = int(np.searchsorted(self.units, units))
        data = np.frombuffer(self.frame(k), np.uint8)
        before = (self.bytes[k - 1], self.units[k - 1], self.chars[k - 1]) if k else (0, 0, 0)
        # A word that ends with the frame can only be told by the next one, whose count says so.
        inside = unit_ends(data, None)
        end = int(inside[units - before[1] - 1])
        return before[0] + end, before[2] + _chars(data[:end])

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
        """The text from byte ``start`` to before ``stop``, one frame at a time."""
        stop = self.size[0] if stop is None else min(stop, self.size[0])
        k = int(np.searchsorted(self.bytes, start, side="right"))
        while start < stop:
            base = self.bytes[k - 1] if k else 0
            yield self.frame(k)[start - base : stop - base]
            start, k = self.bytes[k], k + 1

    def find(self, marks: Iterable[bytes]) -> dict[bytes, int]:
        """The first place of each mark that occurs, also across the ends of frames."""
        marks = list(marks)
        keep, found, tail, at = max(map(len, marks)) - 1, {}, b"", 0
        for piece in self.read():
            piece = tail + piece
            for mark in marks:
                place = -1 if mark in found else piece.find(mark)
                if place >= 0:
                    found[mark] = at + place
            tail = piece[-keep:]
            at += len(piece) - len(tail)
        return found


def _drawn(doc_id: int, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def rearrange(text: Frames, doc_id: int, seed: int = SEED) -> tuple[str, int | None, int | None, Frames]:
    """(form, characters of the prefix, of the middle, output) of one text.

    Both cuts are drawn from the id. ``psm`` puts prefix, suffix and middle one after another, ``spm`` the
    suffix first, each behind its marker; ``plain`` is the text itself.
    """
    first, second, choice, order = _drawn(doc_id, seed)
    if not text.data or choice % 100 >= CHOSEN or text.find((PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, text
    n = text.size[1]
    (a, a_chars), (b, b_chars) = (text.cut(units) for units in sorted((first % (n + 1), second % (n + 1))))
    suffix_first = order % 100 < SUFFIX_FIRST

    def pieces() -> Iterator[bytes]:
        parts = [(PREFIX, 0, a), (SUFFIX, b, None)]
        for mark, start, stop in [*(reversed(parts) if suffix_first else parts), (MIDDLE, a, b)]:
            yield mark
            yield from text.read(start, stop)

    return "spm" if suffix_first else "psm", a_chars, b_chars - a_chars, Frames.of(pieces())


def restore(output: Frames, form: str) -> Iterator[bytes]:
    """The exact text that was rearranged, piece by piece, from the output and its form alone."""
    if form == "plain":
        yield from output.read()
        return
    place = output.find((PREFIX, SUFFIX, MIDDLE))
    ends = sorted([*place.values(), output.size[0]])
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from output.read(place[mark] + len(mark), ends[ends.index(place[mark]) + 1])


def framed_texts(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``frames`` of every text."""

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                data, at = text_bytes(batch.column("text")[lo:hi])
                frames = [Frames.of([data[a:b].tobytes()]).row() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("id")[lo:hi], pa.array(frames, _FRAMES)], ["id", "frames"])

    return texts_by_id(rows, id_col, text_col).mapInArrow(framed, f"id long, frames {FRAMES}")


_FRAMES = pa.list_(pa.struct([("bytes", pa.int64()), ("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


def fill_in_middle(texts: DataFrame, seed: int = SEED) -> DataFrame:
    """Rearrange stored texts: ``id, n`` (units), ``form, prefix_chars, middle_chars, output`` (frames)."""

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = Frames.of_row(row["frames"])
                form, prefix, middle, output = rearrange(text, row["id"], seed)
                rows.append({"id": row["id"], "n": text.size[1], "form": form, "prefix_chars": prefix, "middle_chars": middle, "output": output.row()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", _FRAMES)])
    return texts.mapInArrow(rearranged, f"id long, n long, form string, prefix_chars long, middle_chars long, output {FRAMES}")


def _sha256(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def output_digests(outputs: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with digests of output and restored text in place of the output."""
    kept = [c for c in outputs.columns if c != "output"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column("form").to_pylist()
            stored = (Frames.of_row(frames) for frames in batch.column("output").to_pylist())
            digests = [(_sha256(text.read()), _sha256(restore(text, form))) for text, form in zip(stored, forms)]
            columns = [*(batch.column(c) for c in kept), pa.array([d[0] for d in digests], pa.string()), pa.array([d[1] for d in digests], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "output_sha256", "restored_sha256"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in outputs.schema if f.name in kept)
    return outputs.mapInArrow(digested, f"{schema}, output_sha256 string, restored_sha256 string")


def middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle: form, lengths, and digests of output and restored text."""
    texts = framed_texts(read_table(spark, tables_dir, "documents"))
    return output_digests(fill_in_middle(texts)).withColumnRenamed("id", "doc_id")
