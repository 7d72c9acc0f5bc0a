"""Best-fit packing of tokenized documents into training sequences, planned on the histogram of lengths.

A sequence holds at most ``capacity`` tokens. Only documents longer than that
are cut: every piece but the first is then a full sequence. Two pieces of the
same length are interchangeable, so the packing is planned for counts: from the
longest to the shortest length, all pieces of a length go to the sequences
whose room they fill best, whole groups of equal sequences at once. The plan
is as small as the histogram (``capacity`` rows at most), however many
documents there are. The documents then take the planned slots by their rank
among the pieces of their length.

Ranks need no global sort: a task counts its pieces per length while it encodes
them, and each (task, length) group begins where the groups of earlier tasks end.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.token_files import ByteLevelEncoder
from cardiolens.llm.words import ragged, slices
from cardiolens.session import stored

#: Ranks of one length take this many bits of a slot's search key.
RANK_BITS = 48


@dataclass
class Slots:
    """Planned places: from ``rank`` on, pieces of ``length`` stand ``per_sequence`` to a sequence, from ``offset`` on."""

    length: np.ndarray
    rank: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the rank-th piece of each length."""
        at = np.searchsorted((self.length << RANK_BITS) | self.rank, (length << RANK_BITS) | rank, side="right") - 1
        turn = rank - self.rank[at]
        return self.sequence[at] + turn // self.per_sequence[at], self.offset[at] + turn % self.per_sequence[at] * length


def plan_slots(counts: dict[int, int], capacity: int) -> Slots:
    """Best-fit decreasing over a histogram {length: pieces}; equal sequences are handled as one group."""
    open_groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: [(first sequence, how many)]
    slots, sequences = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        left, rank = counts[length], 0
        rooms = sorted(room for room in open_groups if room >= length)
        while left:
            if rooms:
                room = rooms[0]
                first, many = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room], rooms[0]
            else:
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            each = room // length
            placed = min(left, many * each)
            full, rest = divmod(placed, each)
            slots.append((length, rank, each, first, capacity - room))
            for start, size, new_room in (
                (first, full, room - each * length),
                (first + full, int(rest > 0), room - rest * length),
                (first + full + (rest > 0), many - full - (rest > 0), room),
            ):
                if size and new_room:
                    open_groups[new_room].append((start, size))
            left, rank = left - placed, rank + placed
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    return Slots(*table.T)


def cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pieces per document, start and length of every piece); a cut document's first piece takes what the full ones leave."""
    pieces = np.maximum(1, -(-sizes // capacity))
    first = sizes - (pieces - 1) * capacity
    number = ragged(np.zeros(len(sizes), np.int64), pieces)
    own = np.repeat(first, pieces)
    return pieces, np.where(number == 0, 0, own + (number - 1) * capacity), np.where(number == 0, own, capacity)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of all documents with their length, checksum, and rank among the task's pieces of that length."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = None, np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for part in slices(batches, "text"):
            encoder = encoder or ByteLevelEncoder(source.value)
            ids, sizes = encoder(part["text"])
            data = memoryview(np.insert(ids, np.cumsum(sizes), end_id).astype("<u4").tobytes())
            pieces, start, length = cut(sizes + 1, capacity)
            ends = (np.cumsum(length) * 4).tolist()
            order = np.argsort(length, kind="stable")
            in_order = length[order]
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(order)) - np.searchsorted(in_order, in_order) + seen[in_order]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"].take(pa.array(np.repeat(np.arange(len(sizes)), pieces))),
                "piece": ragged(np.zeros(len(sizes), np.int64), pieces).astype(np.int32),
                "start": start,
                "length": length,
                "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)],
                "task": np.full(len(length), task, np.int32),
                "rank": rank,
            })

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    Each document is its ids and ``end_id``; a null or empty text leaves only the
    end id. Result, one row per piece: doc_id, piece (from 0), start (the document's
    ids before it), length, ids_crc32 (of the ids as little-endian 32-bit integers),
    sequence_id and offset (place in the sequence, without gaps). Repeated doc_ids
    are packed each on its own, a null doc_id stays null, an empty table gives no
    row, and other columns are ignored.
    """
    # Saved once: ranks hold only among the rows of one and the same run of each task.
    pieces = stored(token_pieces(docs, tokenizer_json, capacity, end_id), "token-pieces")
    groups = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    groups = stored(groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "length-groups")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.sparkContext.broadcast(plan_slots(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = slots.value.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            kept = {c: batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict({**kept, "sequence_id": sequence, "offset": offset})

    ranked = pieces.join(groups.drop("n"), ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
