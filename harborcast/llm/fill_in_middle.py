"""Fill-in-the-middle training texts, by a piece table.

The texts of a batch are one immutable buffer, the sentinels another. A
document is a list of pieces, each a span of one buffer: cutting splits a
piece, an arrangement puts pieces in another order behind their sentinels, and
the inverse order gives the text back. Bytes are copied only where a text is
written out; digests are taken over the pieces as they lie.

Documents are cut between lines, so no word or character is ever split. Cuts
and forms follow from a seed and the document's id alone: reruns agree.

Defined results for odd rows: a null text counts as empty; an empty text, and
one that contains a sentinel, stays plain; rows are treated one by one, so
repeated rows and ids give a row each; a null id is written as nothing where
cuts are drawn; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm.tables import documents
from harborcast.llm.words import buffers, pieces

#: Sentinels before the parts of a document, in the order prefix, middle, suffix.
SENTINELS = (b"<P>", b"<M>", b"<S>")
#: Order in which each form shows the parts.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Hundredths of the documents that are rearranged, and of these, that show the suffix first.
REARRANGED, SUFFIX_FIRST = 100, 50


class Piece(NamedTuple):
    """A span of an immutable buffer."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(end=at), self._replace(start=at)

    def view(self) -> memoryview:
        return self.buffer[self.start:self.end]


_MARKS = memoryview(b"".join(SENTINELS))
MARKS = [Piece(_MARKS, 3 * i, 3 * i + 3) for i in range(3)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [piece for i in FORMS[form] for piece in (MARKS[i], parts[i])]


def restore(output: memoryview, form: str) -> list[Piece]:
    """The pieces of an arranged text in their first order, without sentinels."""
    if form not in FORMS:
        return [Piece(output, 0, len(output))]
    text, order, at, shown = output.tobytes(), FORMS[form], 0, []
    for here, after in zip(order, (*order[1:], None)):
        at += len(SENTINELS[here])
        to = len(text) if after is None else text.index(SENTINELS[after], at)
        shown.append(Piece(output, at, to))
        at = to
    return [shown[order.index(i)] for i in range(3)]


def digest(parts: list[Piece]) -> str:
    total = hashlib.sha256()
    for piece in parts:
        total.update(piece.view())
    return total.hexdigest()


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the seed and the id."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4)]


def _texts(parts: list[list[Piece]]) -> pa.Array:
    joined = [b"".join(p.view() for p in of) for of in parts]
    return pa.array(joined, pa.binary()).cast(pa.string())


def _rearranged(batch: pa.RecordBatch, seed: int, share: int, suffix_first: int) -> pa.RecordBatch:
    data, ends = buffers(batch.column("text"))
    table = memoryview(data.tobytes())
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    breaks = np.flatnonzero(data == 0x0A) + 1
    rows = []
    for doc_id, a, b in zip(batch.column("id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
        low, high = np.searchsorted(breaks, (a, b), side="right")
        units = breaks[low:high]
        if b > a and (not len(units) or units[-1] != b):
            units = np.append(units, b)
        n = len(units)
        h = draws(seed, doc_id)
        text = Piece(table, a, b)
        whole = text.view().tobytes()
        if not whole or any(s in whole for s in SENTINELS) or h[2] % 100 >= share:
            rows.append((n, "plain", None, None, [text]))
            continue
        first, last = ((a, *units.tolist())[i] for i in sorted((h[0] % (n + 1), h[1] % (n + 1))))
        form = "spm" if h[3] % 100 < suffix_first else "psm"
        rest, suffix = text.cut(last)
        prefix, middle = rest.cut(first)
        rows.append((n, form, int(characters[first] - characters[a]), int(characters[last] - characters[first]),
                     arrange([prefix, middle, suffix], form)))
    n, form, prefix_chars, middle_chars, parts = zip(*rows)
    return pa.record_batch({
        "id": batch.column("id"), "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
        "prefix_chars": pa.array(prefix_chars, pa.int64()), "middle_chars": pa.array(middle_chars, pa.int64()),
        "output": _texts(parts), "output_sha256": pa.array([digest(p) for p in parts], pa.string())})


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", seed: int = 7, share: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each document's training text ``output``: its parts rearranged so that the middle comes last.

    Also its number of lines ``n``, its ``form``, the sizes of prefix and middle
    in code points (null for plain texts) and the output's SHA-256.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield _rearranged(piece, seed, share, suffix_first)

    return (docs.select(F.col(id_column).cast("long").alias("id"), "text")
            .mapInArrow(run, "id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
            .withColumnRenamed("id", id_column))


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the text ``restored`` from each output and its form, and its SHA-256, instead of the output."""
    kept = [c for c in rearranged.columns if c not in ("output", "restored", "restored_sha256")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "output"):
                data, ends = buffers(piece.column("output"))
                table = memoryview(data.tobytes())
                parts = [restore(table[a:b], form) for form, a, b in zip(piece.column("form").to_pylist(), ends[:-1], ends[1:])]
                yield pa.record_batch([*(piece.column(c) for c in kept), _texts(parts), pa.array([digest(p) for p in parts], pa.string())],
                                      names=[*kept, "restored", "restored_sha256"])

    schema = rearranged.select(*kept).schema.add("restored", "string").add("restored_sha256", "string")
    return rearranged.mapInArrow(run, schema)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the training text and of the text restored from it."""
    return restore_texts(fill_in_middle(documents(spark, folder))).drop("restored")
