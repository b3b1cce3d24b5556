"""Encode whole texts with a byte-pair vocabulary, and decode them again.

White space separates a text into runs that never merge, so runs are encoded once per task and
looked up after that. A long run without white space is encoded by tree concatenation: its pieces
are encoded apart, by the worker that has the text, then joined in pairs. At each join a window of tokens is encoded anew and
grows until its first token is the one the left side had there and its last token the one the right
side had. Byte-pair codes are right when every pair of neighbours is, so the joined tokens are those of
the undivided run.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import slices, texts_by_id
from cellflow.sources.catalog import read_table

#: A run of more bytes is encoded as a tree of pieces of at most so many characters.
PIECE = 1024
#: Runs remembered by one Python worker before it forgets them all.
REMEMBERED = 400_000
#: Runs encoded in one call. The tokenizer needs many times the memory of the text it is given.
TOGETHER = 10_000
#: Separates runs that are encoded in one call. Runs that hold it are encoded alone.
_MARK = b"\x01"


class Encoder:
    """Token ids of whole texts, equal to those of the vocabulary's own tokenizer."""

    def __init__(self, vocabulary: str, piece: int = PIECE):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.no_truncation()
        self.whole.no_padding()
        settings = json.loads(vocabulary)
        self.suffix = settings["model"].get("end_of_word_suffix") or ""
        settings["model"]["end_of_word_suffix"] = None
        # For pieces inside a word, whose last character doesn't end the word.
        self.inner = Tokenizer.from_str(json.dumps(settings)).model
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.piece = piece
        self.known: dict[bytes, bytes] = {}
        self.mark = self.whole.encode(_MARK.decode(), add_special_tokens=False).ids

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit token ids of each UTF-8 text."""
        # Lower-cased runs are fewer, but special tokens are known by their case.
        runs = [(text.lower() if text.isascii() and b"<|" not in text else text).split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set(chain.from_iterable(runs)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in runs]

    def _learn(self, runs: set[bytes]) -> None:
        alone = {r for r in runs if len(r) > self.piece or _MARK in r or b"<|" in r}
        for run in alone:
            self.known[run] = np.array(self.run_ids(run.decode()), "<u4").tobytes()
        rest = list(runs - alone)
        for at in range(0, len(rest), TOGETHER):
            self._learn_together(rest[at : at + TOGETHER])

    def _learn_together(self, rest: list[bytes]) -> None:
        text = (b" " + _MARK + b" ").join(rest).decode()
        ids = np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == self.mark[0]).tolist()
        if len(self.mark) != 1 or len(cuts) != len(rest) - 1:
            for run in rest:
                self.known[run] = np.array(self.whole.encode(run.decode(), add_special_tokens=False).ids, "<u4").tobytes()
            return
        raw = ids.tobytes()
        self.known.update(zip(rest, (raw[4 * a : 4 * b] for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, len(ids)]))))

    def run_ids(self, run: str) -> list[int]:
        """Token ids of a run without white space, however long."""
        if len(run) <= self.piece:
            return self.whole.encode(run, add_special_tokens=False).ids
        out: list[int] = []
        while run:
            at, name = min(((run.find(s), s) for s in self.special if s in run), default=(len(run), ""))
            for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(run[:at])):
                out += self.word_ids(word)
            out += [self.special[name]] if name else []
            run = run[at + len(name) :]
        return out

    def word_ids(self, word: str) -> list[int]:
        """Token ids of one word by tree concatenation of its pieces."""
        pieces = [word[i : i + self.piece] for i in range(0, len(word), self.piece)]
        parts = [[t.id for t in self.inner.tokenize(p)] for p in pieces[:-1]]
        parts.append([t.id for t in self.whole.model.tokenize(pieces[-1])])
        while len(parts) > 1:
            ends = [i + 2 >= len(parts) for i in range(0, len(parts), 2)]
            parts = [self.joined(*parts[i : i + 2], end) if i + 1 < len(parts) else parts[i] for i, end in zip(range(0, len(parts), 2), ends)]
        return parts[0]

    def joined(self, left: list[int], right: list[int], ends_word: bool) -> list[int]:
        """The tokens of both sides' text together, from the tokens of each side."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            last = ends_word and width >= len(right)
            text = "".join(map(self.whole.id_to_token, a + b))
            if last:
                text = text.removesuffix(self.suffix)
            new = [t.id for t in (self.whole.model if last else self.inner).tokenize(text)]
            if (width >= len(left) or new[0] == a[0]) and (width >= len(right) or new[-1] == b[-1]):
                return left[:-width] + new + right[width:]
            width *= 2


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: str) -> Encoder:
    """One encoder for each vocabulary and Python worker, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in slices(texts):
                ids = encoder.ids(texts[lo:hi].cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {"id": batch.column("id")[lo:hi], "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "token_ids": pa.array(ids, pa.binary())}
                )

    return texts_by_id(docs, id_col, text_col).mapInArrow(encoded, "id long, n_tokens long, token_ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the text their tokens stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _encoder(shared.value).whole
        for batch in batches:
            column = batch.column("token_ids")
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                texts = whole.decode_batch([np.frombuffer(i, "<u4").tolist() for i in column[lo : lo + 500].to_pylist()], skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.select("id", "n_tokens", "token_ids").mapInArrow(decoded, "id long, n_tokens long, token_ids binary, decoded string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = read_vocabulary()
    return decode(encode(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary).select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
