"""Phrase mining against plain counting of every phrase, with shards so small that most phrases are rare in each."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from cardiolens.llm import collocations

SCHEMA = "lang string, text string, phrase string, f int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    fixed = ["new york city", "New  York\tstate", "ha ha ha ha ha ha", "à la carte", "by the way"]
    words = ["the", "a", "tree", "walks", "Öl", "under", " ", "way"]

    def text() -> str:
        parts = [rng.choice(fixed if rng.random() < 0.4 else words) for _ in range(rng.randint(1, 60))]
        return "".join(p + rng.choice([" "] * 8 + [". ", ",", "\n", " ; ", "\r\n"]) for p in parts)

    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(150)]
    return [*rows, *[("en", "copied text stands here often")] * 40, ("en", None), ("en", ""), (None, " .. "), ("fr", None), ("xx", "one word")]


def plain_collocations(rows: list[tuple], support: int, longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= support]
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p in phrases:
            if any(f[q] >= f[p] and inside(p, q) for q in phrases):
                continue
            score, _, left, right = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("shard", "filter_bits", "top"), [(collocations.SHARD_BYTES, 1 << 26, 2000), (200, 1 << 15, 7)])
def test_mine_collocations(spark, shard, filter_bits, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7)
    found = collocations.mine_collocations(docs, collocations.Mining(12, 5, shard, filter_bits), top)
    expected = plain_collocations(rows, 12, 5, top)
    assert len(expected) > 10
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_a_small_share_of_a_large_corpus(spark, monkeypatch):
    """Where every phrase of a task has its share of the support, tasks don't report them all at once."""
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7)
    monkeypatch.setattr(collocations, "frequent_somewhere", None)
    found = collocations.mine_collocations(docs, collocations.Mining(12, 5, 200, 1 << 20))
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 12, 5, 2000)


def test_shards_mined_together(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7)
    monkeypatch.setattr(collocations, "LEAST_SHARE", 0)
    found = collocations.mine_collocations(docs, collocations.Mining(12, 5, 200, 1 << 15), 7)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 12, 5, 7)


def test_a_task_makes_no_phrases_of_words_rare_in_it(monkeypatch):
    """What is frequent in shards together is counted exactly, and words that stand there once make no longer phrases."""
    texts = [[f"{name}{i} and {name}{i + 1000} by the way" for i in range(30)] for name in ("left", "right")]
    group = [collocations.Shard([pa.array([*some, None, ""])]) for some in texts]
    keyed: Counter = Counter()
    keys = collocations.Shard.keys

    def counted_keys(shard, lang, first, length):
        keyed[length] += len(first)
        return keys(shard, lang, first, length)

    monkeypatch.setattr(collocations.Shard, "keys", counted_keys)
    _, counts = collocations.frequent_together("en", [*group, collocations.Shard([pa.array([None], pa.string())])], 40, 5)
    assert counts.tolist() == [60] * 7  # and, by, the, way, by the, the way, by the way
    assert [keyed[length] for length in (2, 3, 4, 5)] == [4, 2, 0, 0]


def test_empty_tables(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.mine_collocations(spark.createDataFrame([(None, None, "x", 1)], SCHEMA)).collect() == []


def test_scores_beyond_64_bits(spark):
    """1000 * a * n passes 64 bits here, and the score is still exact."""
    a, n, left, right = 10**8, 3 * 10**11, 2 * 10**8, 7 * 10**8
    over = spark.range(1).selectExpr(f"cast({a}L as decimal(18,0)) a", f"cast({left}L as decimal(18,0)) l", f"cast({right}L as decimal(18,0)) r", f"cast({n}L as decimal(16,0)) n")
    assert over.select(collocations.score("a", "n", "l", "r").alias("s")).first()["s"] == 1000 * a * n // (left * right)
