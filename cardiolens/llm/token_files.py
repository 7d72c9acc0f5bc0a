"""Token-id files: documents as one id array, with Elias-Fano coded boundaries.

A shard holds the ids of consecutive documents, each ended by an end id, in the
narrowest unsigned width that fits the vocabulary. The n + 1 document offsets
and the document ids are non-decreasing sequences, stored as Elias-Fano codes
(about 2 + log2(mean length) bits per document instead of 64): low bits packed,
high bits as gaps in a bit array. ``select`` finds an offset by rank from
per-block counts, so a document can be read without scanning the others.

Layout: ids | documents' Elias-Fano | offsets' Elias-Fano | JSON footer | footer length (4 bytes) | magic.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.shared_files import new_file, shared
from cardiolens.llm.words import WordTable, buffers, ragged, slices
from cardiolens.session import checkpointed, work_path

MAGIC = b"EFTOKEN1"
SHARD_BYTES = 64 << 20
RANK_BLOCK = 4096


@dataclass
class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space, with random access."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = ((values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        high = np.zeros((top >> bits) + n + 1, np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        pack = lambda x: np.packbits(x, bitorder="little")
        return cls(n, bits, pack(low.ravel()), pack(high))

    def __post_init__(self):
        ones = np.bitwise_count(self.high)
        pad = -len(ones) % RANK_BLOCK
        self._before = np.concatenate([[0], np.cumsum(np.pad(ones, (0, pad)).reshape(-1, RANK_BLOCK).sum(1, dtype=np.int64))])

    def _low(self, ranks: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(ranks), np.int64)
        at = ranks[:, None] * self.low_bits + np.arange(self.low_bits)
        return (((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def select(self, rank: int) -> int:
        """The value at a rank: find its block by the counts, then its bit inside the block."""
        if not 0 <= rank < self.count:
            raise IndexError(rank)
        block = int(np.searchsorted(self._before, rank, side="right")) - 1
        bits = np.unpackbits(self.high[block * RANK_BLOCK : (block + 1) * RANK_BLOCK], bitorder="little")
        place = block * RANK_BLOCK * 8 + int(np.flatnonzero(bits)[rank - self._before[block]])
        return ((place - rank) << self.low_bits) | int(self._low(np.array([rank]))[0])

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        ranks = np.arange(self.count)
        return ((places - ranks) << self.low_bits) | self._low(ranks)

    def dump(self) -> tuple[dict, bytes]:
        return {"count": self.count, "low_bits": self.low_bits, "low": len(self.low), "high": len(self.high)}, self.low.tobytes() + self.high.tobytes()

    @classmethod
    def load(cls, head: dict, data: bytes) -> EliasFano:
        raw = np.frombuffer(data, np.uint8)
        return cls(head["count"], head["low_bits"], raw[: head["low"]], raw[head["low"] :])


class ShardWriter:
    """Appends documents' ids to one shared file; close() writes the boundaries and returns the shard's row."""

    def __init__(self, folder: str, width: str):
        self.system, self.path = new_file(folder, "tokens", ".ids")
        self.out, self.width = self.system.open_output_stream(self.path), np.dtype(width)
        self.docs: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.bytes = 0

    def add(self, docs: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        data = ids.astype(self.width).tobytes()
        self.out.write(data)
        self.docs.append(docs)
        self.sizes.append(sizes)
        self.bytes += len(data)

    def close(self) -> dict:
        docs, sizes = np.concatenate(self.docs), np.concatenate(self.sizes)
        base = int(docs[0])
        parts = [EliasFano.of(docs - base).dump(), EliasFano.of(np.concatenate([[0], np.cumsum(sizes)])).dump()]
        foot = json.dumps({"width": self.width.str, "base": base, "ids": int(sizes.sum()), "parts": [p[0] for p in parts]}).encode()
        self.out.write(b"".join(p[1] for p in parts) + foot + len(foot).to_bytes(4, "little") + MAGIC)
        self.out.close()
        return {"path": self.path, "first_doc": base, "docs": len(docs), "ids": int(sizes.sum())}


class Shard:
    """Random access to one token file: document ids, offsets, and the ids of any document."""

    def __init__(self, folder: str, path: str):
        self.file = shared(folder)[0].open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        foot_size = int.from_bytes(tail[:4], "little")
        self.foot = json.loads(self.file.read_at(foot_size, size - 12 - foot_size))
        self.width = np.dtype(self.foot["width"])
        at, parts = self.foot["ids"] * self.width.itemsize, []
        for head in self.foot["parts"]:
            n = head["low"] + head["high"]
            parts.append(EliasFano.load(head, self.file.read_at(n, at)))
            at += n
        self._docs, self.offsets = parts

    def doc_ids(self) -> np.ndarray:
        return self._docs.values() + self.foot["base"]

    def ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((end - start) * self.width.itemsize, start * self.width.itemsize), self.width)

    def document(self, rank: int) -> np.ndarray:
        """Ids of the rank-th document of the shard, its end id included."""
        return self.ids(self.offsets.select(rank), self.offsets.select(rank + 1))


class ByteLevelEncoder:
    """Whole texts to ids with a byte-level tokenizer file, encoding each distinct piece once.

    Texts are cut where a pre-token always begins: at a space that a non-blank
    character follows, at a stop or comma after a letter, and around a single line
    break. The pieces' ids, one after another, are the text's ids.
    """

    STOPS, ASCII_LETTERS = np.zeros(256, bool), np.zeros(256, bool)
    STOPS[list(b",.;:!?")] = True
    ASCII_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
    #: First bytes of characters that may be blank.
    MAYBE_BLANK = np.zeros(256, bool)
    MAYBE_BLANK[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocab.values()) + 1
        self.bytes_of = np.zeros(self.size, np.int64)
        for token, i in vocab.items():
            self.bytes_of[i] = len(token)
        self.table = WordTable(np.uint32)

    def _make(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that begin with a space are encoded as one text and told apart by their tokens' bytes."""
        joined = np.array([len(p) > 1 and p[0] == 0x20 and not self.MAYBE_BLANK[p[1]] for p in pieces], bool)
        order = np.argsort(~joined, kind="stable")
        own = [pieces[i] for i in order.tolist()]
        n = int(joined.sum())
        # In small batches: the library's result takes a hundred bytes and more per token.
        encode = lambda texts: [np.array(e.ids, np.uint32) for k in range(0, len(texts), 2000) for e in self.tokenizer.encode_batch_fast(texts[k : k + 2000], add_special_tokens=False)]
        parts = [encode([b"".join(own[k : min(n, k + 20_000)]).decode()])[0] for k in range(0, n, 20_000)]
        flat = np.concatenate([np.zeros(0, np.uint32), *parts])
        ends = np.searchsorted(np.cumsum(self.bytes_of[flat]), np.cumsum([len(p) for p in own[:n]])) + 1 if n else np.zeros(0, np.int64)
        rest = encode([p.decode() for p in own[n:]])
        sizes = np.concatenate([np.diff(ends, prepend=0), np.array([len(x) for x in rest], np.int64)]).astype(np.int64)
        flat = np.concatenate([flat, *rest])
        at, size = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        at[order], size[order] = np.cumsum(sizes) - sizes, sizes
        return flat[ragged(at, size)], size

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids one after another, and the number of each row."""
        raw, rows = buffers(texts)
        solid = np.append(~self.MAYBE_BLANK[raw[1:]], False)
        before = np.append(np.uint8(0), raw[:-1]) if len(raw) else raw
        line = (raw == 0x0A) & solid & (before > 0x20) & (before < 0x80)
        cut = ((raw == 0x20) & solid) | (self.STOPS[raw] & self.ASCII_LETTERS[before]) | line
        cut[1:] |= line[:-1]
        cut[rows[:-1][np.diff(rows) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        at, size = self.table(raw, starts, ends, self._make)
        pieces = np.concatenate([[0], np.cumsum(size)])
        first = np.searchsorted(starts, rows)
        return self.table.values[ragged(at, size)], np.diff(pieces[first])


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0, shards: int | None = None) -> DataFrame:
    """Write (doc_id, text) as token files in ascending doc_id order; one row per shard.

    A null text is empty and leaves only its end id; a null doc_id has no place
    in the order and is an error. Equal doc_ids stay next to each other. An empty
    table gives no file. Result: path, first_doc, docs, ids, start (ids before the shard).
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, rows = None, None, []
        for piece in slices(batches, "text"):
            encoder = encoder or ByteLevelEncoder(source.value)
            writer = writer or ShardWriter(folder, "<u2" if max(encoder.size, end_id) <= 1 << 16 else "<u4")
            if piece["doc_id"].null_count:
                raise ValueError("a document without an id can't be placed in a token file")
            ids, sizes = encoder(piece["text"])
            writer.add(piece["doc_id"].to_numpy(zero_copy_only=False), np.insert(ids, np.cumsum(sizes), end_id), sizes + 1)
            if writer.bytes >= SHARD_BYTES:
                rows, writer = [*rows, writer.close()], None
        if writer:
            rows.append(writer.close())
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("docs", pa.int64()), ("ids", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange(shards, "doc_id") if shards else ordered.repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id").mapInArrow(write, "path string, first_doc long, docs long, ids long")
    # Saved at once: a task that runs again writes another file, and the saved names are those that count.
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return checkpointed(written).withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str, slice_ids: int = 1 << 20) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["path"])
                docs, ends = shard.doc_ids(), shard.offsets.values()
                sums = np.zeros(len(docs), np.int64)
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_ids, side="right")) - 1)
                    data = memoryview(shard.ids(int(ends[first]), int(ends[last])).astype("<u4").tobytes())
                    cuts = ((ends[first : last + 1] - ends[first]) * 4).tolist()
                    sums[first:last] = [zlib.crc32(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    first = last
                yield pa.RecordBatch.from_pydict({"doc_id": docs, "start": ends[:-1] + row["start"], "n_tokens": np.diff(ends), "ids_crc32": sums})

    spread = shards.repartition(max(1, shards.sparkSession.sparkContext.defaultParallelism * 4), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write docs as token files in the session's shared folder and return what the files hold per document."""
    folder = work_path(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_json), folder)
