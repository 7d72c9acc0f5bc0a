"""Packing of documents into sequences: every id once, no gaps, and no more sequences than a plain best fit needs."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from cardiolens.llm.packing import pack_documents, plan_slots
from cardiolens.llm.queries import tokenizer_source
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, length string, rank int"
CAPACITY = 64


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "tree", "Öl", "walks", "unbelievably", "<|endoftext|>"]) for _ in range(n))
    return [None, "", " ", *["same text"] * 30, text(3000), text(CAPACITY - 1), *(text(rng.randint(1, 90)) for _ in range(80))]


def sequences_of(rows) -> dict[int, list]:
    found = defaultdict(list)
    for r in rows:
        found[r["sequence_id"]].append(r)
    return found


def test_pack_documents(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i // 2 * 2, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    source = tokenizer_source("byte_bpe_50k.json")
    rows = pack_documents(docs, source, CAPACITY).collect()

    tokenizer = Tokenizer.from_str(source)
    expected = []
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        head = len(ids) % CAPACITY or CAPACITY
        cuts = [0, *range(head, len(ids) + 1, CAPACITY)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected.append((i // 2 * 2, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(expected)

    for own in sequences_of(rows).values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert sum(r["length"] for r in own) <= CAPACITY
    assert len(sequences_of(rows)) == best_fit([e[3] for e in expected], CAPACITY)


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences used by best fit, one piece at a time."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_plan_equals_best_fit_by_pieces():
    rng = random.Random(8)
    for _ in range(200):
        capacity = rng.randint(1, 40)
        counts = {rng.randint(1, capacity): rng.randint(0, 50) for _ in range(rng.randint(0, 12))}
        slots, used = plan_slots(counts, capacity), defaultdict(list)
        for length, count in counts.items():
            if count:
                sequence, offset = slots.place(np.full(count, length), np.arange(count))
                for s, o in zip(sequence.tolist(), offset.tolist(), strict=True):
                    used[s].append((o, length))
        for places in used.values():
            places.sort()
            assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
            assert sum(n for _, n in places) <= capacity
        assert len(used) == best_fit([n for n, count in counts.items() for _ in range(count)], capacity)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_source("byte_bpe_50k.json")).collect() == []
