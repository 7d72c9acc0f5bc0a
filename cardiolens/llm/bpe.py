"""BPE encoding by longest matches with backtracking, and decoding through an offset table.

An Aho-Corasick automaton over the vocabulary finds the longest token at every
place of a word. The encoder takes the longest token that is compatible with
the one before it, and steps back to a shorter one at a dead end. Two tokens are
compatible when the merge rules, applied to their joined text, give the same two
tokens; a sequence whose neighbours are all compatible is exactly what the merge
rules give for the whole word. No place is tried again after a dead end, so the
work is linear in the word's length.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.words import Words, WordTable, ragged, slices


#: One letter for the end-of-word mark, so that no token can end inside the mark.
WORD_END = "\0"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeRules:
    """Ranked merges with an end-of-word mark, and the pair-compatibility table derived from them."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        own = lambda t: t.removesuffix(suffix) + WORD_END if t.endswith(suffix) and t != suffix else t
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self.ranks = {(own(a), own(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.ids = {own(t): i for t, i in vocab.items()}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}

    def apply(self, symbols: list[str]) -> list[str]:
        """Merge the best-ranked pair again and again."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def symbols(self, text: str) -> list[str]:
        """Letters of a text, the last one with the end mark if the text has it."""
        return [*text[:-2], text[-2:]] if text.endswith(WORD_END) else list(text)

    def fits(self, before: str, token: str) -> bool:
        """Whether the merge rules leave this boundary as it is; before is empty at a word's start."""
        known = self.compatible.get((before, token))
        if known is None:
            known = self.apply(self.symbols(before + token)) == ([before, token] if before else [token])
            self.compatible[before, token] = known
        return known

    def next_shorter(self, token: str) -> str:
        """The longest token that is a proper prefix of this one; empty if none is."""
        known = self.shorter.get(token)
        if known is None:
            known = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")
            self.shorter[token] = known
        return known


class BpeCodec:
    """Encodes and decodes texts as the given tokenizer file does (split pattern, byte letters, end-of-word mark)."""

    BLANK = r"\p{White_Space}"

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.rules = MergeRules(self.vocab, model["merges"], model["end_of_word_suffix"])
        self.letters = dict(enumerate(byte_letters()))
        self.automaton = ahocorasick.Automaton()
        for token in self.rules.ids:
            self.automaton.add_word(token, len(token) - 1)
        self.automaton.make_automaton()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern.replace(r"^\s", "^" + self.BLANK))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        self.size = max(names) + 1
        self.decoded = OffsetTable([names.get(i, "") + " " for i in range(self.size)])
        self.decimals = OffsetTable([f"{i} " for i in range(self.size)])
        self.known: dict[str, list[int]] = {}
        self.table = WordTable(np.uint32)

    def encode_word(self, letters: str) -> list[int]:
        """Ids of one pre-token, given in byte letters without the end mark."""
        text, rules, compatible = letters + WORD_END, self.rules, self.rules.compatible
        # Matches come by rising end, so the last one of a start is its longest.
        longest = {end - before: end + 1 for end, before in self.automaton.iter(text)}
        tokens, at, dead, size, last = [], 0, set(), len(text), ""
        token = text[: longest.get(0, 0)]
        while at < size:
            if token and at + len(token) not in dead and (compatible.get((last, token)) or rules.fits(last, token)):
                tokens.append(token)
                at += len(token)
                last, token = token, text[at : longest.get(at, 0)]
            elif token:
                token = rules.next_shorter(token)
            else:  # nothing fits here: take the token before it back
                if not tokens:
                    raise ValueError(f"the vocabulary can't spell {letters!r}")
                dead.add(at)
                tokens.pop()
                at -= len(last)
                token, last = rules.next_shorter(last), tokens[-1] if tokens else ""
        return [rules.ids[t] for t in tokens]

    def encode_text(self, text: str) -> list[int]:
        """Ids of any text: special tokens as they stand, the rest normalised, split and encoded."""
        ids: list[int] = []
        for part in self.special_pattern.split(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
            # Lower case must not depend on a letter's neighbours, as it does for this one letter.
            part = part.replace("Σ", "σ").lower()
            for piece in (part,) if part.isascii() and part.isalpha() else self.split.findall(part):
                known = self.known.get(piece)
                if known is None:
                    if len(self.known) >= 250_000:
                        self.known.clear()
                    known = self.known[piece] = self.encode_word(piece.encode().decode("latin-1").translate(self.letters))
                ids += known
        return ids

    def _make(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.encode_text(w.decode()) for w in words]
        sizes = np.array([len(x) for x in ids], np.int64)
        return np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids one after another, and the number of each row. Blanks part words, so each distinct word is encoded once."""
        words = Words(texts)
        at, size = self.table(words.raw, words.starts, words.ends, self._make)
        return self.table.values[ragged(at, size)], np.diff(np.concatenate([[0], np.cumsum(size)])[words.first])


class OffsetTable:
    """Strings by id as one byte array with offsets; joining many takes one gather."""

    def __init__(self, strings: list[str]):
        parts = [s.encode() for s in strings]
        self.size = np.array([len(p) for p in parts], np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def join(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[memoryview]:
        """Per row of `counts` ids: their strings joined by single spaces, as bytes."""
        size = self.size[ids]
        data = memoryview(self.data[ragged(self.at[ids], size)].tobytes())
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return (data[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:], strict=True))


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and its token ids (an empty array for a null or blank text)."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for piece in slices(batches, "text"):
            codec = codec or BpeCodec(source.value)
            ids, counts = codec.encode(piece["text"])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.ListArray.from_arrays(offsets, ids.astype(np.int32))], ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every text, decode it again, and give per document: n_tokens, SHA-256 of the decimal ids and of the decoded text.

    The decoded text joins the tokens' strings with spaces, as the tokenizer
    file asks for. Null and blank texts have no tokens and decode to nothing.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        digest = lambda rows: [hashlib.sha256(r).hexdigest() for r in rows]
        for piece in slices(batches, "text"):
            codec = codec or BpeCodec(source.value)
            ids, counts = codec.encode(piece["text"])
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "n_tokens": counts, "ids_sha256": digest(codec.decimals.join(ids, counts)), "decoded_sha256": digest(codec.decoded.join(ids, counts))})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
