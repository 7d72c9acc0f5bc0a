"""Alignment of two tokenizers against a plain version that looks at every pair of tokens of a text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from cardiolens.llm import token_alignment
from cardiolens.llm.bpe import byte_letters
from cardiolens.llm.queries import tokenizer_bytes, tokenizer_source
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, row string, links int"
COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def made_up_texts() -> list[str | None]:
    """Made-up texts with odd blanks, marks that tokenizers use inside, and letters of many scripts."""
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\r\n", "tree", "Unbelievable", "Öl", "мир", "数据", "🙂", "é", "1234", "...", "don't", "a▁b", "▁", "<|endoftext|>", "</s>", "<0x41>", "\0", " ", "　"]
    texts = ["".join(rng.choice(parts[:15] if k % 3 else parts) for _ in range(rng.randint(1, 25))) for k in range(150)]
    return [None, "", " ", "  ", "\n", "one two", "one two", " one two", " ".join(rng.choice(parts[5:13]) for _ in range(20_000)), *texts]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_str(tokenizer_source("byte_bpe_50k.json")), SentencePieceProcessor(model_proto=tokenizer_bytes("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    value = {letter: k for k, letter in enumerate(byte_letters())}
    rows, corpus = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        data = [bytes(value[c] for c in a.id_to_token(i)) for i in ids[0]], [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        if not text or any(b"".join(d) != whole for d in data):
            rows.append((0, 0, 0, [], ""))
            continue
        ends = [[sum(map(len, d[: k + 1])) for k in range(len(d))] if len(d) < 2000 else running(d) for d in data]
        links, groups, i, j = [], [], 0, 0
        own: tuple[list, list] = ([], [])
        while i < len(ids[0]):
            links.append((ids[0][i], ids[1][j]))
            step_a, step_b = ends[0][i] <= ends[1][j], ends[1][j] <= ends[0][i]
            if step_a:
                own[0].append(str(ids[0][i]))
            if step_b:
                own[1].append(str(ids[1][j]))
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(",".join(own[0]) + "|" + ",".join(own[1]))
                own = ([], [])
        corpus.update(links)
        rows.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most: Counter = Counter()
    for (_, y), n in corpus.items():
        most[y] = max(most[y], n)
    return [(n_a, n_b, n_groups, len(links), sum(corpus[x] == most[x[1]] for x in links), sum(corpus[x] for x in links), digest) for n_a, n_b, n_groups, links, digest in rows]


def running(parts: list[bytes]) -> list[int]:
    total, ends = 0, []
    for p in parts:
        total += len(p)
        ends.append(total)
    return ends


@pytest.mark.parametrize("block", [token_alignment.BLOCK_PAIRS, 200])
def test_align_documents(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = token_alignment.align_documents(docs, tokenizer_source("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model"))
    assert found.columns == list(COLUMNS)
    assert sorted(tuple(r) for r in found.collect()) == sorted((i // 2, *row) for i, row in enumerate(plain_alignment(texts)))


def test_tables_without_tokens(spark):
    align = lambda rows: token_alignment.align_documents(spark.createDataFrame(rows, SCHEMA), tokenizer_source("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")).collect()
    assert align([]) == []
    assert [tuple(r) for r in align([(None, None, "x", 1)])] == [(None, 0, 0, 0, 0, 0, 0, "")]
