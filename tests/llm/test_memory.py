"""Memory that a Python worker needs for long columns of text."""

from __future__ import annotations

import gc
import random
import tracemalloc
import weakref

import pyarrow as pa

from cardiolens.llm.bpe import BpeCodec
from cardiolens.llm.queries import tokenizer_bytes, tokenizer_source
from cardiolens.llm.token_alignment import ByteTokens, PieceTokens
from cardiolens.llm.words import Words, slices


def test_word_arrays_of_a_large_batch_stay_small():
    rng = random.Random(5)
    # Made-up words, 8 MB in one batch.
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(5000)]
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(rng.choices(words, k=1000)) for _ in range(1400)]})
    tracemalloc.start()
    found = sum(len(Words(piece["text"]).hashes()) for piece in slices(iter([batch]), "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 1_400_000
    assert peak < 100 << 20


def test_word_tables_go_with_their_encoders():
    """A worker runs many tasks; the tables of one must not wait for a garbage collection during the next."""
    byte_tokens, piece_tokens, codec = ByteTokens(tokenizer_source("byte_bpe_50k.json")), PieceTokens(tokenizer_bytes("piece_bpe_32k.model")), BpeCodec(tokenizer_source("word_bpe_49k.json"))
    tables = [weakref.ref(x.table) for x in (byte_tokens.encode, piece_tokens, codec)]
    gc.disable()
    try:
        del byte_tokens, piece_tokens, codec
        assert [t() for t in tables] == [None] * 3
    finally:
        gc.enable()
