"""Alignment of two tokenizers' tokens over the same text, and which token pairs meet most in a corpus.

Both tokenizers cover the bytes of a text (with a space before it) without gaps.
All tokens of both sides are sorted by where they start; a running maximum of
their ends shows where a group closes: at a token that starts where everything
before it has ended. Inside a group, tokens whose bytes overlap are linked.

The links' counts over the whole corpus say which token of one vocabulary stands
for which of the other. They are joined back to the links in blocks of bounded
size, each broadcast by itself, so the vocabulary pairs seen may be any number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.bpe import OffsetTable, byte_letters
from cardiolens.llm.token_files import ByteLevelEncoder
from cardiolens.llm.words import SLICE_BYTES, WordTable, buffers, ragged, slices
from cardiolens.session import stored

#: Token pairs in one broadcast block (about 50 MB in a task).
BLOCK_PAIRS = 1_000_000


class ByteTokens:
    """A byte-level tokenizer file: ids of whole texts and the bytes of each id. Special tokens' strings are plain text."""

    def __init__(self, tokenizer_json: str):
        self.encode = ByteLevelEncoder(tokenizer_json)
        self.encode.tokenizer.encode_special_tokens = True
        value = {letter: b for b, letter in enumerate(byte_letters())}
        names = {i: t for t, i in self.encode.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.pieces = [bytes(value[c] for c in names.get(i, "")) for i in range(self.encode.size)]


class PieceTokens:
    """A SentencePiece model that adds a space before a text: ids of such texts and the bytes of each id.

    No piece holds a space after another character, so texts are cut before
    every space that follows one, and each distinct part is encoded once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        name = self.model.id_to_piece
        self.pieces = [bytes([int(name(i)[3:-1], 16)]) if self.model.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.model.vocab_size())]
        if any(b" " in p.lstrip(b" ") for p in self.pieces):
            raise ValueError("pieces of this model go across words")
        self.table = WordTable(np.uint32)

    def _make(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model puts back the space that each part begins with, but gives an empty text no token.
        space = [self.model.piece_to_id("▁")]
        ids = [x or space for k in range(0, len(parts), 5000) for x in self.model.encode([p[1:].decode() for p in parts[k : k + 5000]], num_threads=1)]
        sizes = np.array([len(x) for x in ids], np.int64)
        return np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids one after another, and the number of each row; every row begins with the added space."""
        raw, rows = buffers(texts)
        space = raw == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[rows[:-1]] = True
        starts = np.flatnonzero(cut)
        at, size = self.table(raw, starts, np.append(starts[1:], len(raw)), self._make)
        return self.table.values[ragged(at, size)], np.diff(np.concatenate([[0], np.cumsum(size)])[np.searchsorted(starts, rows)])


def coalesce(starts: np.ndarray, ends: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """The group of each token: groups break where a token starts at or after all earlier ends."""
    order = np.lexsort((sides, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all tokens (starts, ends) of a and b whose ranges overlap; a token meets a run of the other side's."""
    first = np.searchsorted(b[1], a[0], side="right")
    many = np.searchsorted(b[0], a[1], side="left") - first
    return np.repeat(np.arange(len(many)), many), ragged(first, many)


class Aligner:
    """Aligns the tokens of two tokenizers in batches of texts that begin with a space."""

    def __init__(self, a, b):
        self.sides = (a, b)
        self.sizes = tuple(np.array([len(p) for p in side.pieces], np.int64) for side in self.sides)
        self.decimals = OffsetTable([f"{i}," for i in range(max(len(a.pieces), len(b.pieces)))])

    def tokens(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids and numbers per row; a row that is blank but for its first space, or whose tokens don't spell it, has none."""
        raw, rows = buffers(texts)
        good = np.diff(rows) > 1
        ids, counts = map(list, zip(*(side.encode(texts) for side in self.sides), strict=True))
        for side, sizes, own, count in zip(self.sides, self.sizes, ids, counts, strict=True):
            size = sizes[own]
            spelt = np.frombuffer(b"".join(side.pieces), np.uint8)[ragged((np.cumsum(sizes) - sizes)[own], size)]
            ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(count)])]
            if np.array_equal(ends, rows) and np.array_equal(spelt, raw):
                continue
            for k in np.flatnonzero(good):
                good[k] = np.array_equal(spelt[ends[k] : ends[k + 1]], raw[rows[k] : rows[k + 1]])
        if not good.all():
            ids = [own[np.repeat(good, count)] for own, count in zip(ids, counts, strict=True)]
            counts = [np.where(good, count, 0) for count in counts]
        return ids, counts

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        """Per row: tokens of both sides, groups, links, a digest of the groups, and every link as a * (size of b) + b."""
        (a, b), (n_a, n_b) = self.tokens(texts)
        size = [sizes[own] for sizes, own in zip(self.sizes, (a, b), strict=True)]
        ends = [np.cumsum(x) for x in size]
        starts = [end - x for end, x in zip(ends, size, strict=True)]
        group = coalesce(np.concatenate(starts), np.concatenate(ends), np.repeat([0, 1], [len(a), len(b)]))
        group_a, group_b = group[: len(a)], group[len(a) :]
        row_a, row_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        n_groups = np.diff(np.append(group_a, group_a[-1] + 1 if len(a) else 0)[row_a])
        link_a, link_b = overlaps((starts[0], ends[0]), (starts[1], ends[1]))
        n_links = np.diff(np.searchsorted(link_a, row_a))
        links = a[link_a].astype(np.int64) * len(self.sides[1].pieces) + b[link_b]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": self.digests(a, b, group_a, group_b, row_a + row_b), "links": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n_links)]).astype(np.int32), links)}

    def digests(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, rows: np.ndarray) -> list[str]:
        """SHA-256 of each row's groups, written like a1,a2|b1;a3|b2,b3; empty for a row without tokens."""
        # In writing order, a token of a comes after b's tokens of earlier groups, one of b after a's up to its own group.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a, side="left")
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = a, b
        mark[place_a[np.diff(group_a, append=-1) != 0]] = ord("|")
        mark[place_b[np.diff(group_b, append=-1) != 0]] = ord(";")
        size = self.decimals.size[ids]
        ends = np.cumsum(size)
        data = self.decimals.data[ragged(self.decimals.at[ids], size)]
        data[ends - 1] = mark
        text, at = memoryview(data.tobytes()), np.concatenate([[0], ends])[rows].tolist()
        return [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(at[:-1], at[1:], strict=True)]


def alignments(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row per document with its figures, its links, and a row number of its own."""
    source = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = None, TaskContext.get().partitionId() << 40
        for part in slices(batches, "text", SLICE_BYTES // 2):
            aligner = aligner or Aligner(ByteTokens(source.value[0]), PieceTokens(source.value[1]))
            yield pa.RecordBatch.from_pydict({"row": row + np.arange(len(part)), "doc_id": part["doc_id"], **aligner(part["text"])})
            row += len(part)
        pa.default_memory_pool().release_unused()  # the worker stays, idle or with another task

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    return texts.mapInArrow(align, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>")


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, n, best): how many links hold each token pair, and whether no pair of the same b token has more."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = stored(counts, "pair-counts").withColumn("b", F.col("pair") % size_b)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Align a byte-level tokenizer (a) with a SentencePiece model (b) over all documents (doc_id, text).

    Result per document: doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    token pairs), n_best (links whose pair is the most frequent of its b token in the
    corpus, ties included), count_sum (the links' corpus counts added up) and
    groups_sha256. A null or empty text, or one that either side can't spell byte for
    byte, has no tokens: zeros and an empty digest. Repeated doc_ids keep a row each,
    a null doc_id stays null, and other columns are ignored.
    """
    from sentencepiece import SentencePieceProcessor

    aligned = stored(alignments(docs, tokenizer_json, piece_model), "aligned-tokens")
    counts = stored(pair_counts(aligned, SentencePieceProcessor(model_proto=piece_model).vocab_size()), "best-pairs")
    blocks = -(-counts.count() // BLOCK_PAIRS)
    links = aligned.select("row", F.explode("links").alias("pair"))
    scored = [links.join(F.broadcast(counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k)), "pair") for k in range(blocks)]
    figures = aligned.drop("links")
    if not scored:  # no document has tokens
        return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "groups_sha256")
    sums = reduce(DataFrame.unionAll, [s.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")) for s in scored])
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return figures.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
