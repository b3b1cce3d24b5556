"""Jobs that compare rows with each other, against brute force over small tables."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cellflow.llm import decontaminate, jaccard, repeats, spread, vectors
from cellflow.llm.words import find_words, shingles

DOCS = "doc_id long, text string"


def _sets(texts):
    hashes, at = shingles(find_words(pa.array([t or "" for t in texts])))
    return [frozenset(hashes[a:b].tolist()) for a, b in zip(at, at[1:])]


def _classes(ids, links):
    """Smallest id reachable and number of links of each row."""
    n, i, j = len(ids), np.array([a for a, _ in links], int), np.array([b for _, b in links], int)
    root = spread.local_roots(n, i, j)
    least = defaultdict(lambda: 1 << 60)
    for r, own in zip(root, ids):
        least[r] = min(least[r], own)
    degree = np.bincount(np.concatenate((i, j)), minlength=n)
    return sorted((own, least[r], int(d)) for own, r, d in zip(ids, root, degree))


def _near_copies(rng):
    """Made-up texts: copies with up to three words changed, exact copies, and texts without words."""
    words = [f"w{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        base = list(rng.choice(words, rng.integers(3, 120)))
        for _ in range(rng.integers(1, 9)):
            copy = list(base)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(len(copy))] = "new"
            texts.append(" ".join(copy))
    return texts + ["", None, "?!", texts[0], texts[0]]


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_similar_documents_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(spread.in_blocks, "__defaults__", (block_rows,))
    texts = _near_copies(np.random.default_rng(3))
    sets = _sets(texts)
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    found = jaccard.similar_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert sorted((r.id, r.class_id, r.n_links) for r in found) == _classes(list(range(len(texts))), links)


@pytest.mark.parametrize("across", [False, True])
def test_shortened_prefixes_join_the_same_groups_as_all_pairs(across):
    """Made-up signatures: five originals, each copied with some hashes changed, all below one prefix."""
    rng = np.random.default_rng(8)
    hashes = jaccard.TREES * jaccard.LABEL_HASHES
    originals = rng.integers(0, 256, (5, hashes), dtype=np.uint8)
    rows = originals[rng.integers(0, 5, 80)]
    changed = rng.random(rows.shape) < rng.choice([0.0, 0.1, 0.3], (80, 1))
    rows = np.where(changed, rng.integers(0, 256, rows.shape, dtype=np.uint8), rows)
    tree, shortest = 3, jaccard.prefix_length(0.8)
    rows[:, tree * jaccard.LABEL_HASHES :][:, :shortest] = 7
    node, block = rng.permutation(80) * 10, rng.integers(0, 2, 80)
    run = {"node": node, "signature": [r.tobytes() for r in rows], "tree": [tree] * 80, "block": block, "across": [across] * 80}
    found = jaccard._candidates(0.8)(pa.table(run))

    least = np.floor(hashes * 0.8 - 4 * np.sqrt(hashes * 0.8 * 0.2))
    alike = (rows[:, None] == rows[None]).sum(axis=2) >= least
    label = rows[:, tree * jaccard.LABEL_HASHES :][:, : jaccard.LABEL_HASHES]
    alike &= (label[:, None, :shortest] == label[None, :, :shortest]).all(axis=2)
    i, j = np.nonzero(np.triu(alike & ((block[:, None] != block[None]) | (not across)), 1))
    place = {int(n): k for k, n in enumerate(node)}
    a, b = (np.array([place[n] for n in found.column(c).to_pylist()]) for c in "ab")
    assert 0 < len(a) < 80
    assert (spread.local_roots(80, a, b) == spread.local_roots(80, i, j)).all()


def test_no_documents_have_no_classes(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], DOCS)).count() == 0
    assert jaccard.prefix_length(0.8) < jaccard.prefix_length(0.95)


@pytest.mark.parametrize("block_rows", [2048, 5])
def test_vector_links_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(spread.in_blocks, "__defaults__", (block_rows,))
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    rows = [(centres[rng.integers(30)] + 0.07 * rng.standard_normal(16)).astype(np.float32).tolist() for _ in range(900)]
    rows += [rows[0], rows[0], None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0], []]
    found = vectors.link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()
    unit = np.array(rows[:902])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = np.argwhere(np.tril(unit @ unit.T >= 0.95, -1)).tolist()
    assert sorted((r.id, r.component_id, r.n_links) for r in found) == _classes(list(range(len(rows))), links)


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(9)
    rows = []
    for length, count in ((16, 600), (24, 500), (8, 40)):
        centres = rng.standard_normal((20, length))
        rows += [(centres[rng.integers(20)] + 0.05 * rng.standard_normal(length)).astype(np.float32).tolist() for _ in range(count)]
    found = vectors.link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()
    links = []
    for length in (16, 24, 8):
        own = [i for i, row in enumerate(rows) if len(row) == length]
        unit = np.array([rows[i] for i in own])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        links += [(own[i], own[j]) for i, j in np.argwhere(np.tril(unit @ unit.T >= 0.95, -1))]
    assert sorted((r.id, r.component_id, r.n_links) for r in found) == _classes(list(range(len(rows))), links)


@pytest.mark.parametrize("many", [10_000, 1])
def test_repeats_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_RUNS", many)
    rng = np.random.default_rng(5)
    passages = ["".join(rng.choice(list("abcdefgh "), 300)) for _ in range(5)]
    rows = [(5, None), (6, ""), (None, passages[0]), (900, passages[0]), (3, "ab" * 90), (7, "ab" * 70), (8, "a" * 200), (9, "a" * 120)]
    for i in range(150):
        cuts = [(passages[rng.integers(5)], rng.integers(250), rng.integers(20, 120)) for _ in range(rng.integers(1, 4))]
        rows.append((int(rng.choice([i, i, 5])), "é".join(p[a : a + n] for p, a, n in cuts)))
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for at in range(len(raw) - 49) if doc is not None else ():
            first[raw[at : at + 50]] = min(doc, first.get(raw[at : at + 50], doc))
    wanted = []
    for doc, text in rows:
        raw, gone = (text or "").encode(), set()
        for at in range(len(raw) - 49) if doc is not None else ():
            if first[raw[at : at + 50]] < doc:
                gone.update(range(at, at + 50))
        wanted.append((doc or 0, bytes(c for k, c in enumerate(raw) if k not in gone), sum(k - 1 not in gone for k in gone)))
    found = repeats.without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.id or 0, bytes(r.kept), len(r.spans)) for r in found) == sorted(wanted)


@pytest.mark.parametrize("block", [20_000, 7])
def test_leaks_match_exact_containment(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK", block)
    rng = np.random.default_rng(6)
    words = [f"w{k}" for k in range(3000)]
    items = [" ".join(rng.choice(words, n)) for n in (6, 9, 20, 45, 90, 200, 7, 12, 33, 70)] + ["two words", "", None]
    docs = [" ".join(rng.choice(words, rng.integers(0, 900))) for _ in range(60)]
    docs = [f"{d[: len(d) // 2]} {items[i % 10]} {d[len(d) // 2 :]}" if i % 3 else d for i, d in enumerate(docs)] + ["Two words!", None, items[5][:300]]
    item_sets, doc_sets = _sets(items), _sets(docs)
    wanted = {(d, i) for d, held in enumerate(doc_sets) for i, s in enumerate(item_sets) if s and len(s & held) >= 0.8 * len(s)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # A column that clashes with the added one is replaced.
    table = spark.createDataFrame([(i, d, "x") for i, d in enumerate(docs)], "doc_id long, text string, leaks string")
    found = decontaminate.with_leaks(table, benchmark).collect()
    assert {(r.doc_id, leak.item_id) for r in found for leak in r.leaks} == wanted and len(found) == len(docs)


def test_short_items_are_found_in_long_texts():
    rng = np.random.default_rng(8)
    words = [f"w{k}" for k in range(5000)]
    items = [" ".join(rng.choice(words, n)) for n in (5, 6, 7, 8, 9, 10, 11, 12) for _ in range(40)]
    docs = [" ".join([*rng.choice(words, 400), item, *rng.choice(words, 400)]) for item in items]
    index = decontaminate.ItemIndex(list(range(len(items))), [np.array(sorted(s), np.uint64) for s in _sets(items)], [len(t.split()) for t in items])
    found = set(map(tuple, index.candidates(*shingles(find_words(pa.array(docs)))).tolist()))
    assert {(i, i) for i in range(len(items))} <= found


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (70, 70)], "a long, b long")
    assert {r.id: r.root for r in spread.components(links, "chain").collect()} == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def test_redacted_spans(spark):
    df = spark.createDataFrame([("ab😀cdef", [(1, 3), (2, 4), (6, 7)]), ("x", [])], "text string, spans array<struct<start:int,end:int>>")
    assert [r[0] for r in df.select(corpus_pipeline.without_spans("text", "spans")).collect()] == ["a[secret]de[secret]", "x"]


def test_every_stage_takes_odd_rows(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, text + " more", None, None, None), (None, None, None, None, None), (3, "", "en", "a", 0), (4, "token=a1b2c3d4e5f6a7b8c9d0", "en", "a", 26)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        kept = {}
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf001)
            kept[name] = out.count()
            if name != "tokens":
                assert out.columns == docs.columns
        if kept["tokens"]:
            assert kept == {"toxicity": 6, "near_duplicates": 4, "decontamination": 6, "secrets": 6, "tokens": 6}


def test_items_of_a_few_words_are_found_inside_long_documents(spark):
    # Made-up items of one to five words.
    items = [(1, "Paris"), (2, "red fox"), (3, "the red fox"), (4, "a b c d"), (5, "a b c d e"), (6, "?!"), (7, "red fox")]
    filler = " ".join(f"w{k}" for k in range(3000))
    docs = {
        1: f"{filler} the red, FOX {filler}", 2: f"{filler} a b c d e {filler}", 3: "paris", 4: f"{filler} red {filler} fox", 5: f"parisian a b c {filler}",
        6: "red fox", 7: "", 8: None, 9: f"x a b c d",
    }
    wanted = {1: {2, 3, 7}, 2: {4, 5}, 3: {1}, 6: {2, 7}, 9: {4}}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for least in (1, 3):
        found = {r.doc_id: {leak.item_id for leak in r.leaks} for r in decontaminate.with_leaks(table, benchmark, least_words=least).collect()}
        assert found == {d: {i for i in wanted.get(d, ()) if len(items[i - 1][1].split()) >= least} for d in docs}


def test_redacting_many_spans_matches_plain_python(spark):
    rng = np.random.default_rng(4)
    rows = []
    for n in (1, 5, 127, 128, 129, 700):
        text = "".join(rng.choice(list("ab\u00e9\U0001f600 "), 3000))
        start = np.sort(rng.integers(0, 2950, n))
        rows.append((text, [(int(a), int(a + k)) for a, k in zip(start, rng.integers(1, 40, n))]))
    wanted = []
    for text, spans in rows:
        at, out = 0, ""
        for start, end in spans:
            out += text[at:start] + corpus_pipeline.REDACTED if start >= at else ""
            at = max(at, end)
        wanted.append(out + text[at:])
    df = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int>>").coalesce(1)
    assert [r[0] for r in df.select(corpus_pipeline.without_spans("text", "spans")).collect()] == wanted


def test_stages_leave_other_columns_alone(spark, sf001):
    # Names that the stages use for what they add.
    names = ["score", "worst_sentence", "leaks", "_key", "key", "live", "document", "clean", "a.b"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` double" for n in names)
    rows = [(n, f"A plain text with password: Winter{n}2024 in it.", "en", "s", 1, *[7.5 + k for k in range(len(names))]) for n in range(3)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns
        got = out.collect()
        assert got and all(tuple(r)[5:] == rows[0][5:] for r in got), name


def test_tasks_send_a_shared_passage_to_the_sort_once():
    # Made-up documents around one passage, read in slices of a few documents.
    rng = np.random.default_rng(5)
    passage = "".join(rng.choice(list("abcdefgh "), 400))
    texts = ["".join(rng.choice(list("ijklmnop "), 100)) + passage for _ in range(200)]
    batches = [pa.RecordBatch.from_pydict({"id": pa.array(range(lo, lo + 20), pa.int64()), "text": texts[lo : lo + 20]}) for lo in range(0, 200, 20)]
    sent = defaultdict(int)
    for out in repeats._packed_runs(1 << 20)(iter(batches)):
        for first, known in zip(out.column("first").to_pylist(), out.column("known").to_pylist()):
            for digit in np.frombuffer(first, np.uint32)[~np.frombuffer(known, np.bool_)].tolist():
                sent[digit] += 1
    inside = sum(len(t) - 49 for t in texts)
    # What remains are runs at the passage's start, which differ, and the first document's own.
    assert sum(n > 3 for n in sent.values()) <= 5 and sum(sent.values()) < inside / 4


def test_pipeline_leaves_only_its_result(spark, sf001):
    shared = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() > 0 and len({f.split("-")[0] for f in set(os.listdir(shared)) - before}) == 1
