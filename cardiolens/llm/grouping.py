"""Whole groups from sorted Arrow batches, and connected components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.session import checkpointed


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new key begins, in a table sorted by integer keys."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        value = table[key].to_numpy()
        new[1:] |= value[1:] != value[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold every row of their keys, with the row at which each group begins (and the end)."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        last = pa.Table.from_batches([waiting[0].slice(0, 1), batch]) if len(waiting) > 1 else pa.Table.from_batches([batch])
        starts = group_starts(last, keys)
        if len(starts) < 2:
            continue
        table = pa.Table.from_batches(waiting)
        cut = table.num_rows - (last.num_rows - int(starts[-1]))
        if cut > 0:
            done = table.slice(0, cut)
            yield done, np.append(group_starts(done, keys), cut)
            waiting = table.slice(cut).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, np.append(group_starts(table, keys), table.num_rows)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node of the links (a, b) is connected with: (node, component).

    Every round points nodes at the least neighbour they know, first from the
    smaller side of a link and then from the larger, until nothing changes; the
    number of rounds grows with the logarithm of a component's width. Only
    minima are gathered per node, so a node with very many links is no burden.
    """
    # Saved first: links may be one of several spanning sets, and computed twice they could differ.
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        links = joined.select("a", F.col("least").alias("b")).union(joined.where("b != least").select("b", "least")).distinct()
        links = checkpointed(links)
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
