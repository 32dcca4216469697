"""Rearranged texts, packed sequences and hard negatives against plain restatements, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from harborcast.llm import fill_in_middle, hard_negatives, packing
from tests.llm.helpers import TEXTS, corpus

#: Made-up texts with line breaks in odd places, sentinels, and white space of all kinds.
LINES = [*TEXTS, "\n", "a\n\nb", "one\ntwo\nthree", "é\n漢字\n\n😀 end\n", "keep <P> as it is\nplain", "almost <P\n<S\n", " lead\n \t\n tail  ",
         *("".join(Random(i).choices(["ab", "é", "\n", " ", "<", "漢"], k=i)) for i in range(60))]


def rearranged(doc_id, text):
    """Form, sizes and output of one text by direct slicing."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    texts = LINES + LINES[:3]
    rows = [(i if i < len(LINES) else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    want = sorted(((i, *rearranged(i, t)) for i, t, _ in rows), key=str)
    made = fill_in_middle.fill_in_middle(docs)
    got = made.collect()
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=str) == want
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert all(r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest() for r in got)
    back = fill_in_middle.restore_texts(made).collect()
    assert sorted(((r.doc_id, r.restored) for r in back), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert all(r.restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest() for r in back)
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_those_of_whole_texts(vocabulary):
    parts = [" ", "  ", "\n", " \n", "\n ", "\t", "a", "B", "é", "'s", "'", "12", ".", " ", "　", "😀", "\r\n", "ing", " the", "\x1c", "\x85", "<|endoftext|>"]
    draw = Random(5)
    texts = [t or "" for t in LINES] + ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    with open(vocabulary, encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(texts))
        whole = [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == whole


def test_pieces_fill_sequences_without_gaps(spark, vocabulary):
    docs = corpus(spark, LINES).union(corpus(spark, LINES[:4]))
    made = packing.token_pieces(docs, vocabulary, capacity=64)
    placed = packing.pack(made.drop("ids"), 64).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in enumerate(LINES):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows = sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.piece)
        copies = 2 if doc_id < 4 else 1
        assert len(rows) == copies * math.ceil(len(ids) / 64)
        for r in rows[::copies]:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        assert sum(r.length for r in rows) == copies * len(ids) and all(r.length == 64 for r in rows if r.piece)
    check_sequences(placed, 64)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packing.pack(made, 64)).collect()}
    assert max(map(len, whole.values())) <= 64 and sum(map(len, whole.values())) == sum(r.length for r in placed)


def check_sequences(placed, capacity):
    held = {}
    for r in placed:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


# Where pieces only fit one another in pairs, what one block has too many of, another can't use once it is joined: small blocks cost more.
@pytest.mark.parametrize("lengths, spare", [([], 0), ([3], 0), ([0, 0, 0], 1), ([60] * 500, 0), ([40] * 300 + [24] * 300, 60),
                                            (list(range(1, 65)) * 40, 60), ([1] * 4000, 1)])
def test_packing_is_tight(spark, lengths, spare, monkeypatch):
    # Blocks of at most 64 pieces and groups of two, so that small tables need several levels of the tree.
    monkeypatch.setattr(packing, "BLOCK", 6)
    monkeypatch.setattr(packing, "DEALT", 8)
    monkeypatch.setattr(packing, "FAN", 2)
    items = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "offset long, length int")
    placed = packing.pack(items, 64).collect()
    assert len(placed) == len(lengths)
    used = check_sequences(placed, 64)
    best = max(sum(lengths) / 64, sum(n > 32 for n in lengths))
    assert used <= math.ceil(best) + spare


def test_longer_items_have_sequences_to_themselves(spark):
    placed = packing.pack(spark.createDataFrame([(70,), (None,), (10,), (54,)], "length long"), 64).collect()
    assert len({r.sequence_id for r in placed if r.length}) == 2 and {r.offset for r in placed if r.length == 70} == {0}


def hard(rows, least=80):
    """Hard negatives by scoring every pair."""
    valid = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            valid[i] = min(valid.get(i, row), row)
    out = []
    for a, (label, anchor) in valid.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, of) for i, (of, v) in valid.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(i, -s) for s, i, of in scored if of != label and least * -p <= 100 * -s <= 100 * -p]
            out.extend((a, positive, rank + 1, i, -p, s) for rank, (i, s) in enumerate(window[:5]))
    return sorted(out)


@pytest.mark.parametrize("blocks", [1, 4])
def test_hard_negatives(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "SMALL_BLOCK", 1000 // blocks)
    monkeypatch.setattr(hard_negatives, "FIRST", 4)
    monkeypatch.setattr(hard_negatives, "GROUP", 7)
    draw = Random(blocks)
    rows = [(i, draw.randrange(3), [draw.gauss(i % 5 == d, 0.4) for d in range(6)]) for i in range(400)]
    rows += [(i, 0, [0.25, -0.5, 0.0]) for i in range(400, 460)] + [(i, 1, rows[i - 460][2]) for i in range(460, 500)]
    rows += [rows[0], (10, 0, [0.1] * 6), (None, 1, [1.0]), (600, None, [1.0]), (610, 1, None), (620, 1, [1.0, None]), (630, 1, [math.nan]),
             (640, 1, [math.inf]), (650, 2, []), (660, 2, [1e9, 1.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, block int")
    from pyspark.sql import functions as F
    got = sorted(tuple(r) for r in hard_negatives.mine_negatives(table, F.col("id") % 10 == 0).collect())
    assert got == hard(rows) and len(got) > 200
    assert hard_negatives.mine_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("largest", [200, 1 << 16, 1 << 28])
def test_groups_of_anchors_are_scored_at_once(largest):
    """Exact in single and double precision and in whole numbers; equal scores, as copies have, go by id."""
    draw = np.random.default_rng(largest)
    units = draw.integers(-largest, largest, (3000, 3))
    units[1000:2000] = units[7]
    ids, labels = draw.permutation(3000), np.arange(3000) % 4
    lists = hard_negatives.Lists(ids, labels, units)
    score = units[:200] @ units.T
    most = np.stack([np.sort(score, axis=1)[:, -40], np.full(200, hard_negatives.ANY[1])], axis=1)
    least = np.stack([most[:, 0] // 2, np.full(200, hard_negatives.ANY[0])], axis=1)
    window, found, value = lists.search(ids[:200], labels[:200], units[:200], least, most, 5, False)
    want = []
    for a in range(200):
        order = [i for i in np.lexsort((ids, -score[a])) if labels[i] != labels[a]]
        for g in range(2):
            want += [(2 * a + g, ids[i], score[a, i]) for i in [i for i in order if least[a, g] <= score[a, i] <= most[a, g]][:5]]
    assert list(zip(window, found, value)) == want
