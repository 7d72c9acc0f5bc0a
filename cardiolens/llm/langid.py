"""Language identification with unigram pieces, summed over all segmentations of a word.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; a text's is the product over its words. The piece probabilities
are fitted by expectation maximisation on word counts of a bounded sample of
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.words import Words, WordTable, slices, span_hasher, span_hashes

UNKNOWN = "und"
#: Documents per language that the model is fitted on, about; and words per language, at most.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 1000, 30_000
MAX_PIECE, MAX_WORD = 12, 40
#: Words worked on together.
BLOCK = 10_000
#: Probability of a byte that no piece covers, and the counts each piece has before any is seen.
FLOOR, SMOOTHING = 1e-7, 0.05


def vocabulary(model: bytes) -> list[str]:
    """The pieces of a sentencepiece model, lower-cased, with a space for a word's start."""
    from sentencepiece import SentencePieceProcessor

    reader = SentencePieceProcessor(model_proto=model)
    pieces = (reader.id_to_piece(i) for i in range(reader.get_piece_size()) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i)))
    return sorted({p.replace("▁", " ").lower() for p in pieces if 0 < len(p.replace("▁", " ").encode()) <= MAX_PIECE})


class Lattice:
    """All pieces inside a list of words: which piece, if any, covers each byte range."""

    def __init__(self, words: list[bytes], keys: np.ndarray, order: np.ndarray):
        """keys: sorted hashes of the vocabulary; order: their piece numbers. Long words are cut into parts of MAX_WORD bytes."""
        parts = [(i, w[k : k + MAX_WORD]) for i, w in enumerate(words) for k in range(0, max(1, len(w)), MAX_WORD)]
        parts.sort(key=lambda p: -len(p[1]))
        self.owner = np.array([i for i, _ in parts], np.int64)
        self.size = np.array([len(w) for _, w in parts], np.int64)
        raw = np.frombuffer(b"".join(w for _, w in parts), np.uint8)
        first = np.cumsum(self.size) - self.size
        width = int(self.size.max(initial=0))
        self.pieces = np.full((min(MAX_PIECE, width), width + 1, len(parts)), -1, np.int32)
        hashes = span_hasher(raw)
        for end in range(1, width + 1):
            n = int(np.searchsorted(-self.size, -end, side="right"))
            for size in range(1, min(end, MAX_PIECE) + 1):
                h = hashes(first[:n] + end - size, first[:n] + end)
                at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                self.pieces[size - 1, end, :n] = np.where(keys[at] == h, order[at], -1)

    def steps(self, end: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """(size, words that reach `end`, piece of each) for every piece length."""
        n = int(np.searchsorted(-self.size, -end, side="right"))
        for size in range(1, min(end, MAX_PIECE) + 1):
            yield size, n, self.pieces[size - 1, end, :n]

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Probability of every prefix of every word. p: pieces x languages, the last row for uncovered bytes."""
        alpha = np.zeros((self.pieces.shape[1], len(self.size), p.shape[1]))
        alpha[0] = 1
        for end in range(1, len(alpha)):
            for size, n, piece in self.steps(end):
                found = np.flatnonzero(piece >= 0) if size > 1 else np.arange(n)
                alpha[end, found] += alpha[end - size, found] * p[piece[found]]
        return alpha

    def expected(self, p: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each word occurs in each language."""
        alpha, count = self.forward(p), np.zeros_like(p)
        beta = np.zeros_like(alpha)
        beta[self.size, np.arange(len(self.size))] = weight[self.owner] / alpha[self.size, np.arange(len(self.size))]
        for end in range(len(alpha) - 1, 0, -1):
            for size, n, piece in self.steps(end):
                found = np.flatnonzero(piece >= 0) if size > 1 else np.arange(n)
                own = p[piece[found]] * beta[end, found]
                np.add.at(count, piece[found], alpha[end - size, found] * own)
                beta[end - size, found] += own
        return count


@dataclass
class LanguageModel:
    """languages: names; pieces: vocabulary; p: probability of each piece (and, last, of an uncovered byte) per language."""

    languages: list[str]
    pieces: list[str]
    p: np.ndarray

    def __post_init__(self):
        parts = [x.encode() for x in self.pieces]
        size = np.array([len(x) for x in parts], np.int64)
        ends = np.cumsum(size)
        keys = span_hashes(np.frombuffer(b"".join(parts), np.uint8), ends - size, ends)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]

    def lattice(self, words: list[bytes]) -> Lattice:
        return Lattice([b" " + w for w in words], self.keys, self.order)

    def word_scores(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per word: log probability in each language, then whether it has a letter; flat, for a WordTable."""
        texts = [w.decode("utf-8", "replace").lower() for w in words]
        out = np.zeros((len(words), len(self.languages) + 1))
        out[:, -1] = [any(map(str.isalpha, t)) for t in texts]
        order = sorted(range(len(texts)), key=lambda i: len(texts[i]))  # words of one length take the least room together
        for k in range(0, len(texts), BLOCK):
            own = np.array(order[k : k + BLOCK])
            lattice = self.lattice([texts[i].encode() for i in own.tolist()])
            logs = np.log(lattice.forward(self.p)[lattice.size, np.arange(len(lattice.size))])
            np.add.at(out[:, :-1], own[lattice.owner], logs)
        return out.ravel(), np.full(len(words), out.shape[1])


def fit(counts: list[tuple[str, str, int]], pieces: list[str], rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities to (language, word, count) rows."""
    languages = sorted({c[0] for c in counts})
    words = sorted({c[1] for c in counts}, key=lambda w: (len(w), w))
    place, column = {w: i for i, w in enumerate(words)}, {x: i for i, x in enumerate(languages)}
    weight = np.zeros((len(words), len(languages)))
    for language, word, n in counts:
        weight[place[word], column[language]] += n
    model = LanguageModel(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    model.p[-1] = FLOOR
    blocks = [(model.lattice([w.encode() for w in words[k : k + BLOCK]]), weight[k : k + BLOCK]) for k in range(0, len(words), BLOCK)]
    for _ in range(rounds):
        count = sum(lattice.expected(model.p, w) for lattice, w in blocks) + SMOOTHING
        model.p = count / count[:-1].sum(0)
        model.p[-1] = FLOOR
    return model


def train(docs: DataFrame, vocabulary_model: bytes, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Fit a model to the rows of (doc_id, text, lang) with a lang; None if there are none.

    About `sample_documents` documents of each language are read, chosen by a
    hash of doc_id, and their SAMPLE_WORDS most frequent words.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chance = F.lit(0)
    for language, n in sizes.items():
        chance = F.when(F.col("lang") == language, int(1e6 * min(1.0, sample_documents / n)) + 1).otherwise(chance)
    words = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance).select("lang", F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word")).where("word != ''")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts = words.groupBy("lang", "word").count().withColumn("rank", rank).where(F.col("rank") <= SAMPLE_WORDS).select("lang", "word", "count").collect()
    return fit([tuple(r) for r in counts], vocabulary(vocabulary_model)) if counts else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """lang_pred and score (its probability among the languages) for every row of (doc_id, text).

    A null text and one without a letter are "und" with score 0, and so is
    every text when there is no model. Equal scores go to the first name.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.p) if model else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*known.value) if known.value else None
        scores = WordTable(np.float32) if own else None
        for piece in slices(batches, "text"):
            names, best = np.full(piece.num_rows, UNKNOWN, object), np.zeros(piece.num_rows)
            if own:
                words, width = Words(piece["text"]), len(own.languages) + 1
                at, _ = scores(words.raw, words.starts, words.ends, own.word_scores)
                total = np.zeros((len(words) + 1, width))
                np.cumsum(scores.values[: scores.used].reshape(-1, width)[at // width], axis=0, dtype=np.float64, out=total[1:])
                total = total[words.first[1:]] - total[words.first[:-1]]
                logs, letters = total[:, :-1], total[:, -1] > 0.5
                share = np.exp(logs - logs.max(1, keepdims=True))
                top = logs.argmax(1)
                names[letters] = np.array(own.languages, object)[top[letters]]
                best = np.where(letters, share.max(1) / share.sum(1), 0.0)
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "lang_pred": pa.array(names.tolist(), pa.string()), "score": best})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
