"""Repeatable splits: exact sizes, no effect of partitioning, the hash rule itself."""

from __future__ import annotations

import hashlib

import pytest

from cardiolens.operators.splits import shuffle_rows, split_exact, split_random


def _h(tag, i):
    return int(hashlib.md5(f"{tag}:{i}".encode()).hexdigest()[:8], 16)


@pytest.mark.parametrize("n,test_rows", [(15, 11), (45, 31), (1, 1), (2, 1), (10, 7)])
def test_exact_split_sizes_round_in_doubles(spark, n, test_rows):
    df = spark.range(1, n + 1)
    split = {r.id: r.split for r in split_exact(df).collect()}
    assert len(split) == n
    assert sum(1 for s in split.values() if s == "test") == test_rows
    order = sorted(range(1, n + 1), key=lambda i: (_h("split", i), i))
    assert [split[i] for i in order] == ["test"] * test_rows + ["train"] * (n - test_rows)


def test_positions_ignore_partitioning(spark):
    df = spark.range(0, 3000)
    one = {r.id: r.position for r in shuffle_rows(df.repartition(1)).collect()}
    many = {r.id: r.position for r in shuffle_rows(df.repartition(13), bits=4).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 3001))
    order = sorted(range(3000), key=lambda i: (_h("split", i), i))
    assert [one[i] for i in order] == list(range(1, 3001))


def test_random_split_follows_hash(spark):
    got = {r.id: r.split for r in split_random(spark.range(0, 500).repartition(7)).collect()}
    assert got == {i: ("train" if _h("lr", i) % 100 < 80 else "test") for i in range(500)}


def test_empty_input(spark):
    assert split_exact(spark.range(0)).count() == 0
