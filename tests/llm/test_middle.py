"""Fill-in-the-middle texts, against the rule applied to whole texts with a regular expression."""

import hashlib
import random
import re

import pytest

from cellflow.llm import middle
from cellflow.llm.middle import Frames

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _texts():
    """Made-up texts of words, odd white space and characters of every width, some with markers."""
    rng = random.Random(5)
    parts = ["a", "word", " ", "  ", "\n", "\t\r", "é", "中文", "\U0001f600", " ", " ", "\x1c", "<", "P>", "<S", ">"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    return [None, "", " ", "x", " x ", "x<M>y", "long" * 50, " " * 200, *texts]


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, mid, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        form, output, sizes = "plain", text, (None, None)
    elif h[3] % 100 < 80:
        form, output, sizes = "spm", f"<S>{suffix}<P>{prefix}<M>{mid}", (len(prefix), len(mid))
    else:
        form, output, sizes = "psm", f"<P>{prefix}<S>{suffix}<M>{mid}", (len(prefix), len(mid))
    return (doc_id, n, form, *sizes, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text)))


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 16])
def test_every_cut_of_a_stored_text(frame_bytes):
    for text in _texts():
        data = (text or "").encode()
        frames = Frames.of([data[:3], data[3:]], frame_bytes)
        units = UNIT.findall(text or "")
        assert frames.size == (len(data), len(units), len(text or ""))
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert frames.cut(k) == (len(before.encode()), len(before))
        assert b"".join(frames.read(2, 9)) == data[2:9]


def test_documents_match_the_rule(spark, scratch, monkeypatch):
    monkeypatch.setattr(Frames.of, "__defaults__", (16,))
    rows = [(n, text, "extra") for n, text in enumerate(_texts())]
    rows.append(rows[9])
    spark.createDataFrame(rows, "doc_id long, text string, frames string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted((tuple(r) for r in middle.middle_digests(spark, scratch).collect()), key=str)
    assert got == sorted((_expected(n, text) for n, text, _ in rows), key=str)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert middle.middle_digests(spark, scratch).collect() == []
