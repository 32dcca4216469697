"""Packing of tokenised documents into training sequences of one length.

Documents become token ids with an end id behind them. Only documents longer
than a sequence are cut, into full pieces after a first one that takes the
rest. Pieces are then packed into as few sequences as possible, in levels:
blocks of pieces are packed by themselves, longest first, each piece where it
leaves the least room. Nearly full sequences are final. Those with the most
room are packed once more, as if they were pieces, together with those of other
blocks, and so on up a tree of blocks.

What goes up the tree is small whatever the corpus holds: of a packed block's
sequences at most one is up to half full, as two such would have been joined.
A group of FAN blocks thus has no more than FAN small sequences to place, for
which the FAN roomiest others of each block are enough.

Defined results for odd rows: a null text is an empty document, which has its
end id alone; repeated rows and ids are packed one by one; a piece longer than
a sequence, where lengths come from elsewhere, has one to itself, and a null
length counts as 0; an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from harborcast.llm.tables import documents
from harborcast.llm.words import pieces
from harborcast.session import broadcast_if_small, discard, materialize

CAPACITY = 1024
END = 2
#: Most pieces that are packed in one go, as a power of two, and fewest that are dealt to a task: large blocks pack tighter.
BLOCK, DEALT = 17, 12
#: Blocks that one step of the tree packs together.
FAN = 32
#: Words that are tokenised in one row.
ROW = 1000
#: Most known strings that a tokenising process remembers.
KNOWN = 1 << 20

#: White space with what stands behind it, up to the next white space.
STRETCH = re.compile(r"\s*\S+|\s+")


#: How byte-level vocabularies cut a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def ranks(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes, each with its id, which is its rank among merges.

    Such a vocabulary writes bytes that print as Latin-1 as their characters, and
    the others, in order, as the characters from 256 on.
    """
    model = json.loads(definition)["model"]
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if any(model["vocab"][token] != 256 + i for i, token in enumerate(merged)):
        raise ValueError("the vocabulary's ids do not follow its merges")
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)}.difference(prints)))}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if i < 256 + len(merged)}


class Encoder:
    """The ids that the tokenizers library gives texts, for byte-level vocabularies; each distinct stretch of text is tokenised once.

    Such a vocabulary starts a new word at white space that follows anything
    else, whatever stands before. Most texts are just cut at their spaces; those
    with other white space before a space are cut by pattern.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        # The same vocabulary in a library that is several times faster on words.
        self.words = tiktoken.Encoding("words", pat_str=WORD, mergeable_ranks=ranks(definition), special_tokens={})
        # A byte-level vocabulary writes each byte of a token as one character.
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.open = np.zeros(0, bool)  # whether each stretch ends in white space, which what follows may belong to
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def number(self, stretches: list[str]) -> np.ndarray:
        """The number of each stretch; those not seen before are tokenised."""
        known = self.known
        new = [s for s in dict.fromkeys(stretches) if s not in known]
        if new:
            # Words behind a space can be tokenised in a row: each starts a new token.
            plain = [s[:1] == " " and not s[-1].isspace() and not any(t in s for t in self.special) for s in new]
            closed, others = [s for s, p in zip(new, plain) if p], [s for s, p in zip(new, plain) if not p]
            rows = [self.words.encode_ordinary("".join(closed[i:i + ROW])) for i in range(0, len(closed), ROW)]
            rows += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(rows), np.uint32)
            passed = np.concatenate(([0], np.cumsum(self.bytes[ids])))
            ends = np.searchsorted(passed, np.cumsum([len(s.encode()) for s in chain(closed, others)]))
            known.update(zip(chain(closed, others), range(len(known), len(known) + len(new))))
            self.open = np.concatenate((self.open, np.zeros(len(closed), bool), np.array([s[-1:].isspace() for s in others], bool)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + ends))
            self.ids = np.concatenate((self.ids, ids))
        return np.fromiter(map(known.__getitem__, stretches), np.int64, len(stretches))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts and ends among them."""
        if len(self.known) > KNOWN:
            self.forget()
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        texts = texts.fill_null("")
        cut = pc.split_pattern(texts, " ")
        words, bounds = cut.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(cut).to_numpy())))
        first = bounds[:-1]
        coded = words.dictionary_encode()
        numbers = self.number([f" {word}" for word in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        numbers[first] = self.number(words.take(pa.array(first)).to_pylist())
        unclear = self.open[numbers]
        unclear[bounds[1:] - 1] = False
        unclear = np.flatnonzero(np.logical_or.reduceat(unclear, first))
        if unclear.size:
            parts = np.split(numbers, bounds[1:-1])
            for i in unclear.tolist():
                parts[i] = self.number(STRETCH.findall(texts[i].as_py()))
            numbers, bounds = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        begin = self.ends[numbers]
        sizes = self.ends[numbers + 1] - begin
        at = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(at[-1]) + np.repeat(begin - at[:-1], sizes)]
        return ids, at[bounds]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Each document's pieces: number, start among its ids, length, the ids and their CRC-32 as little-endian 32-bit numbers.

    ``tokenizer`` is the path of a byte-level vocabulary as the tokenizers library writes it.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                ids = np.insert(ids, ends[1:], end)
                ends = ends + np.arange(len(ends))
                sizes = np.diff(ends)
                count = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                # All pieces but a document's first are full, so they are counted back from its end.
                stop = sizes[row] - (count[row] - 1 - piece) * capacity
                start = np.maximum(stop - capacity, 0)
                offsets = np.append(ends[row] + start, ends[-1])
                data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                yield pa.record_batch({
                    "id": part.column("id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(stop - start, pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())],
                                          pa.int64())})

    return (docs.select(F.col(id_column).cast("long").alias("id"), "text")
            .mapInArrow(run, "id long, piece int, start long, length long, ids array<int>, ids_crc32 long")
            .withColumnRenamed("id", id_column))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack lengths, longest first, each where it leaves the least room.

    Gives each one's sequence and offset, then for each sequence the first that it took, and its room.
    """
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    opened_by: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # has bit r set where a sequence with room r exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = some >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[free].pop()
            if not by_room[free]:
                some ^= 1 << free
        else:
            free, chosen = max(capacity, size), len(room)
            room.append(free)
            opened_by.append(i)
        place[i], offset[i] = chosen, capacity - free if size <= capacity else 0
        room[chosen] = free - size
        by_room[free - size].append(chosen)
        some |= 1 << (free - size)
    return place, offset, np.array(opened_by, np.int64), np.array(room, np.int64)


def _open(room: np.ndarray) -> np.ndarray:
    """Whether each sequence is among the roomiest, which are packed once more."""
    still = np.zeros(len(room), bool)
    still[np.argsort(-room, kind="stable")[:FAN + 1]] = True
    return still & (room > 0)


def _pack_blocks(items: DataFrame, capacity: int) -> DataFrame:
    """``items`` with their sequence and offset; one item of each sequence to pack once more also has its room."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task, block, held = TaskContext.get().partitionId(), 0, []

        def packed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            lengths = np.maximum(rows.column("length").fill_null(0).to_numpy(), 0)
            place, offset, first, room = best_fit(lengths, capacity)
            still_open = np.full(len(lengths), -1, np.int64)
            still_open[first] = np.where(_open(room), room, -1)
            number = ((task << 17 | block) << BLOCK) + place
            yield from (rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))
                        .append_column("room", pa.array(still_open, mask=still_open < 0)).combine_chunks().to_batches())

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, (1 << BLOCK) - sum(b.num_rows for b in held))
                batch = batch.slice(part.num_rows)
                held.append(part)
                if sum(b.num_rows for b in held) == 1 << BLOCK:
                    yield from packed(pa.Table.from_batches(held))
                    block, held = block + 1, []
        if held:
            yield from packed(pa.Table.from_batches(held))

    added = [StructField(name, LongType()) for name in ("sequence_id", "offset", "room")]
    return items.mapInArrow(run, StructType([*items.schema.fields, *added]))


def _pack_group(capacity: int):
    """Sequences of some blocks, packed as pieces: each one's new sequence, its shift there, and room to pack once more."""
    def run(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("bin").to_numpy())
        numbers, room = rows.column("bin").to_numpy()[order], rows.column("room").to_numpy()[order]
        place, shift, first, left = best_fit(capacity - room, capacity)
        still_open = np.full(len(numbers), -1, np.int64)
        still_open[first] = np.where(_open(left), left, -1)
        return pa.table({"bin": numbers, "into": numbers[first][place], "shift": shift, "room": pa.array(still_open, mask=still_open < 0),
                         "part": pa.repeat(rows.column("part")[0], len(numbers))})

    return run


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``items`` with a ``sequence_id`` and an ``offset`` for each, by their ``length``.

    Items are shuffled, so pass keys and lengths rather than texts. Columns of
    the result's names are replaced.
    """
    spark = items.sparkSession
    items = materialize(items.drop("sequence_id", "offset", "room").withColumn("length", F.col("length").cast("long")))
    # Every block gets a mixture of the whole corpus, whatever order it is stored in.
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), items.count() >> DEALT))
    placed = materialize(_pack_blocks(items.repartition(tasks).sortWithinPartitions(F.rand(0)), capacity))
    discard(items)

    block = F.shiftright("sequence_id", BLOCK)
    open_bins = placed.where("room is not null")
    parts = -(-open_bins.select(block).distinct().count() // FAN)
    bins = open_bins.select(F.col("sequence_id").alias("bin"), "room", F.pmod(F.xxhash64(block), F.lit(max(parts, 1))).alias("part"))
    moves = None
    while parts:
        merged = materialize(bins.groupBy("part").applyInArrow(_pack_group(capacity), "bin long, into long, shift long, room long, part long"))
        step = merged.select("bin", "into", "shift")
        if moves is None:
            moves = step
        else:
            later = step.toDF("into", "last", "more")
            moves = materialize(moves.join(broadcast_if_small(later), "into", "left").select(
                "bin", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")))
        if parts == 1:
            break
        parts = -(-parts // FAN)
        bins = merged.where("room is not null").select("bin", "room", F.pmod("part", F.lit(parts)).alias("part"))
    if moves is None:
        return placed.drop("room")
    moves = broadcast_if_small(moves.where("bin <> into").toDF("sequence_id", "_into", "_shift"))
    return placed.join(moves, "sequence_id", "left").select(
        *items.columns, F.coalesce("_into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("_shift", F.lit(0))).alias("offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces with their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 1,024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(documents(spark, folder), tokenizer).drop("ids"))
