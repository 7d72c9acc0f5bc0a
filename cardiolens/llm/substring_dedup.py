"""Removal of long passages that an earlier document has, by hashed word blocks of grouped suffixes.

A passage is repeated when 50 consecutive words also stand in a document with a
smaller doc_id. The suffixes that begin such windows are dealt into groups by a
phrase of eight words that equal windows choose alike (the one with the least
hash), so each group fits a task. There a tree of hashes grows downwards by
blocks of words; a node with a single suffix is dropped, and an inner node at
depth 50 is a repeat, whose smallest doc_id keeps its words. Groups that
would be too large take longer phrases, up to the whole window: their trees are
single nodes, and their smallest doc_id is a plain aggregate.

Only phrases found in several documents are followed, and equal documents are
settled beforehand, so little text moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.grouping import whole_groups
from cardiolens.llm.words import Words, mix, ragged, slices, span_hasher, window_hashes
from cardiolens.session import checkpointed

WINDOW, PHRASE = 50, 8
#: A phrase in more documents than this is lengthened to the whole window.
GROUP = 2000


def _least_phrases(hashes: np.ndarray, window: int) -> np.ndarray:
    """For the window at every word, the least hash of its phrases; windows across rows are the caller's to skip."""
    phrase = min(PHRASE, window)
    least, width, across = window_hashes(hashes, phrase), 1, window - phrase + 1
    while 2 * width <= across:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = across - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest and len(least) > rest else least if not rest else least[:0]


def _window_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same least phrase: row, first word, number of windows, phrase."""
    least = _least_phrases(words.hashes(), window)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.flatnonzero(row[: len(least)] == row[window - 1 : window - 1 + len(least)]) if len(least) else np.zeros(0, np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (least[start[1:]] != least[start[:-1]]) | (row[start[1:]] != row[start[:-1]])
    at = np.flatnonzero(new)
    return row[start[at]], start[at], np.diff(np.append(at, len(start))), least[start[at]]


def repeated_suffixes(words: np.ndarray, suffixes: np.ndarray, docs: np.ndarray, depth: int) -> np.ndarray:
    """Marks suffixes whose first `depth` words also begin a suffix of a smaller document.

    words: hashes of all words; suffixes: where each suffix begins; docs: its document.
    """
    label = span_hasher(words)
    alive, node, at = np.arange(len(suffixes)), np.zeros(len(suffixes), np.uint64), 0
    while at < depth:
        below = min(depth, max(PHRASE, 2 * at))
        edge = label(suffixes[alive] + at, suffixes[alive] + below)
        _, child, size = np.unique(mix(node) + edge, return_inverse=True, return_counts=True)
        inner = size[child] > 1
        alive, node, at = alive[inner], child[inner].astype(np.uint64), below
    marked = np.zeros(len(suffixes), bool)
    if len(alive):
        first = np.full(int(node.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, node.astype(np.int64), docs[alive])
        marked[alive] = docs[alive] > first[node.astype(np.int64)]
    return marked


def _spans(docs: np.ndarray, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """Covered word ranges of windows, neighbours joined: doc_id, start, stop."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + window)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(docs))[: len(at)] - 1
    return pa.RecordBatch.from_pydict({"doc_id": docs[at], "start": starts[at], "stop": starts[last] + window})


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """Per row of (doc_id, text): n_words, n_removed, kept_sha256, and with keep_text the kept text.

    A word goes when a window that covers it also starts in a document with a
    smaller doc_id; windows are judged on the input. Kept words are joined by
    single spaces for the digest. The kept text is the original one where
    nothing was removed. Null texts have no words and stay null. Rows with
    one doc_id must have one text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = Words(piece["text"])
            row, _, _, phrase = _window_runs(words, window)
            at = np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "n_words": np.diff(words.first), "sha": pa.array([hashlib.sha256(t).digest() for t in words.joined()], pa.binary()), "phrases": pa.ListArray.from_arrays(at, phrase.view(np.int64))})

    base = checkpointed(docs.mapInArrow(describe, "doc_id long, n_words long, sha binary, phrases array<long>"))
    first = base.groupBy("sha").agg(F.min("doc_id").alias("first_id"), F.min_by("phrases", "doc_id").alias("phrases"))
    phrases = first.where(F.size("phrases") > 0).select(F.col("first_id").alias("doc_id"), F.explode(F.array_distinct("phrases")).alias("phrase"))
    shared = phrases.groupBy("phrase").agg(F.count("*").alias("size")).where("size > 1")
    followed = phrases.join(shared, "phrase").groupBy("doc_id").agg(F.collect_list(F.when(F.col("size") <= GROUP, F.col("phrase"))).alias("short"), F.collect_list(F.when(F.col("size") > GROUP, F.col("phrase"))).alias("long"))
    texts = checkpointed(followed.join(docs.dropDuplicates(["doc_id"]) if keep_text else docs, "doc_id"))

    def cut(long: bool):
        """Runs of windows with a followed phrase: their words for a tree, or with long phrases a hash of each window."""

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches, "text"):
                words = Words(piece["text"])
                row, start, count, phrase = _window_runs(words, window)
                lists = piece["long" if long else "short"]
                wanted = mix(lists.flatten().to_numpy().view(np.uint64)) + np.repeat(np.arange(len(lists), dtype=np.uint64), lists.value_lengths().to_numpy())
                found = np.isin(mix(phrase) + row.astype(np.uint64), wanted)
                row, start, count, phrase = row[found], start[found], count[found], phrase[found]
                ids, place, h = piece["doc_id"].to_numpy()[row], start - words.first[row], words.hashes()
                if long:
                    at = ragged(start, count)
                    yield pa.RecordBatch.from_pydict({"window": span_hasher(h)(at, at + window).view(np.int64), "doc_id": np.repeat(ids, count), "start": ragged(place, count)})
                else:
                    size = count + window - 1
                    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({"phrase": phrase.view(np.int64), "doc_id": ids, "start": place, "words": pa.ListArray.from_arrays(ends, h[ragged(start, size)].view(np.int64))})

        return work

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["phrase"]):
            lists = table["words"].combine_chunks()
            size = lists.value_lengths().to_numpy().astype(np.int64)
            count = size - window + 1
            ids, place = np.repeat(table["doc_id"].to_numpy(), count), ragged(table["start"].to_numpy(), count)
            found = repeated_suffixes(lists.flatten().to_numpy().view(np.uint64), ragged(np.cumsum(size) - size, count), ids, window)
            yield _spans(ids[found], place[found], window)

    span = "doc_id long, start long, stop long"
    runs = texts.where(F.size("short") > 0).mapInArrow(cut(False), "phrase long, doc_id long, start long, words array<long>")
    spans = runs.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(search, span)
    windows = texts.where(F.size("long") > 0).mapInArrow(cut(True), "window long, doc_id long, start long")
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("last > owner").drop("last")
    spans = spans.union(windows.join(owners, "window").where("doc_id > owner").select("doc_id", "start", (F.col("start") + window).alias("stop")))
    spans = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = Words(piece["text"])
            change = np.zeros(len(words) + 1, np.int64)
            for name, sign in (("starts", 1), ("stops", -1)):
                at = np.repeat(words.first[:-1], piece[name].value_lengths().to_numpy()) + piece[name].flatten().to_numpy()
                np.add.at(change, at, sign)
            keep = np.cumsum(change)[:-1] == 0
            kept = [bytes(t) for t in words.joined(keep)]
            left = np.concatenate([[0], np.cumsum(keep)])[words.first]
            out = {"doc_id": piece["doc_id"], "removed": np.diff(words.first) - np.diff(left), "kept": pa.array([hashlib.sha256(t).hexdigest() for t in kept])}
            yield pa.RecordBatch.from_pydict(out | ({"kept_text": pa.array([t.decode() for t in kept])} if keep_text else {}))

    changed = texts.select("doc_id", "text").join(spans, "doc_id").mapInArrow(cut_out, "doc_id long, removed long, kept string" + ", kept_text string" * keep_text)
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    out = base.drop("phrases").join(first.select("sha", "first_id"), "sha").join(changed.dropDuplicates(["doc_id"]), "doc_id", "left")
    removed = F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0)))
    sha = F.when(copy, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept", F.lower(F.hex("sha"))))
    text = [F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text")] if keep_text else []
    return out.select("doc_id", "n_words", removed.alias("n_removed"), sha.alias("kept_sha256"), *text)
