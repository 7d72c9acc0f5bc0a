"""Similarity join of documents on word shingles, with signature trees.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Documents that can link meet in groups: each lists
its shingles in one fixed order (rare ones by hash, then common ones), and
similar sets share many of their first shingles. A group is searched with a
signature tree, whose nodes hold the OR of their documents' token bitmaps and
their range of set sizes. Walking pairs of nodes from the root drops those whose
largest possible overlap is too small. What is left is compared on whole sets.

How many first shingles are listed decides what can be missed. Where more than a
tenth of a set is common shingles, the list is as long as an exact prefix filter
needs and nothing can be missed. Elsewhere it has KEYS entries, of which a
linking pair shares at least SHARED but for a chance below 1e-9 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.grouping import connected_components, whole_groups
from cardiolens.llm.words import Words, mix, slices, window_hashes
from cardiolens.session import checkpointed

WIDTH, PERCENT = 5, 75
KEYS, SHARED = 32, 6
#: A shingle is common from this share of all documents; so the list of common ones can't outgrow the words of this many documents.
COMMON_SHARE, COMMON_LEAST = 1 / 500, 64
#: Larger groups are cut into blocks, and each pair of blocks is searched by itself.
BLOCK = 512
FAN_OUT = 8


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; with fewer words than `width`, all of them as one."""
    words = Words(texts, lower=True)
    h = words.hashes()
    every = window_hashes(h, width)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        out.append(np.unique(every[a : b - width + 1]) if b - a >= width else window_hashes(h[a:b], b - a)[:1] if b > a else every[:0])
    return out


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of shingles that very many documents have.

    Counts only what repeats within a slice of a task, so rare shingles are never
    shuffled. The list sets an order and needn't be exact.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            sets = shingle_sets(piece["text"], width)
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": found[n > 2].view(np.int64), "n": n[n > 2]})

    least = max(COMMON_LEAST, int(docs.count() * COMMON_SHARE))
    rows = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(rows.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _listed(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The set's first shingles in the order all documents use, and how many of them a linking partner shares at least."""
    n = len(shingles)
    often = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(n, bool)
    ordered = np.concatenate([shingles[~often], shingles[often]])
    if 10 * int(often.sum()) > n:
        # Never fewer than KEYS, which partners with few common shingles count on.
        return ordered[: max(KEYS, n + (-percent * n // 100) + 1)], 1
    return ordered[:KEYS], min(SHARED, -(-percent * n // 100))


class SignatureTree:
    """Documents of one group under nodes that hold OR-combined token bitmaps and size ranges."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, needs: np.ndarray):
        """tokens: a row of marks per document, one column per token; tokens share the 256 bits of a bitmap."""
        bits = np.zeros((len(tokens), 256), bool)
        for at in range(0, tokens.shape[1], 256):
            bits[:, : tokens.shape[1] - at] |= tokens[:, at : at + 256]
        self.order = np.lexsort((*np.packbits(bits, axis=1)[:, :4].T, sizes))
        signature = np.packbits(bits[self.order], axis=1).view(np.uint64)
        sizes, needs = sizes[self.order], needs[self.order]
        spare = tokens.sum(1)[self.order] - np.bitwise_count(signature).sum(1, dtype=np.int64)
        # Per level, leaves first: bitmap, least and greatest size, least need, most tokens that share a bit with another.
        self.levels = [(signature, sizes, sizes, needs, spare)]
        while len(self.levels[-1][1]) > 1:
            cut = np.arange(0, len(self.levels[-1][1]), FAN_OUT)
            self.levels.append(tuple(f.reduceat(x, cut, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum), self.levels[-1], strict=True)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of documents left after walking down pairs of nodes whose overlap can be large enough."""
        a = b = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            signature, low, high, need, spare = self.levels[depth]
            overlap = np.bitwise_count(signature[a] & signature[b]).sum(1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
            keep = (overlap >= np.maximum(need[a], need[b])) & near
            a, b = a[keep], b[keep]
            if depth:
                below = len(self.levels[depth - 1][1])
                step = np.arange(FAN_OUT)
                a = np.repeat((a[:, None] * FAN_OUT + step).ravel(), FAN_OUT)
                b = (np.repeat(b, FAN_OUT)[:, None] * FAN_OUT + step).ravel()
                keep = (a <= b) & (b < below) if depth > 1 else (a < b) & (b < below)
                a, b = a[keep], b[keep]
        return (self.order[a], self.order[b]) if len(self.order) > 1 else (a[:0], b[:0])


def candidates(group: np.ndarray, side: np.ndarray, place: np.ndarray, sizes: np.ndarray, needs: np.ndarray, at: np.ndarray, listed: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that share enough listed shingles, found in the group of the first one they share.

    group: ascending group number per row; side: pairs of one side other than 0
    are left out; place: where the group's shingle stands in the row's list;
    at: n + 1 offsets of the lists in `listed`.
    """
    row = np.repeat(np.arange(len(group)), np.diff(at))
    late = np.arange(len(listed)) - at[row] >= place[row]
    token, alive = mix(listed.view(np.uint64)) + group[row].astype(np.uint64), np.ones(len(group), bool)
    for _ in range(3):
        # A row needs enough shingles that others of its group have too; where all rows share an earlier one, that one's group has their pairs.
        _, token, count = np.unique(token, return_inverse=True, return_counts=True)
        elsewhere = np.zeros(int(group[-1]) + 1, bool)
        elsewhere[group[row[~late & (count[token] == np.bincount(group[alive], minlength=len(elsewhere))[group[row]])]]] = True
        again = count[token] > 1
        alive &= (np.bincount(row[late & again], minlength=len(group)) >= needs) & ~elsewhere[group]
        keep = alive[row] & again
        row, late, token = row[keep], late[keep], token[keep]
    rows = np.flatnonzero(alive)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group[rows])) + 1, [len(rows)]])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if b - a < 2:
            continue
        own = rows[a:b]
        part = slice(*np.searchsorted(row, [own[0], own[-1] + 1]))
        names, column = np.unique(token[part], return_inverse=True)
        marks = np.zeros((2, b - a, -(-len(names) // 64) * 64), bool)
        marks[late[part].astype(int), np.searchsorted(own, row[part]), column] = True
        i, j = SignatureTree(marks[1], sizes[own], needs[own]).pairs(percent) if b - a > FAN_OUT else np.triu_indices(b - a, 1)
        earlier, later = np.packbits(marks, axis=2).view(np.uint64)
        enough, step = np.zeros(len(i), bool), max(1, (1 << 21) // earlier.shape[1])
        for k in range(0, len(i), step):
            x, y = i[k : k + step], j[k : k + step]
            enough[k : k + step] = (np.bitwise_count(later[x] & later[y]).sum(1, dtype=np.int64) >= np.maximum(needs[own[x]], needs[own[y]])) & ~(earlier[x] & earlier[y]).any(1)
        i, j = own[i[enough]], own[j[enough]]
        apart = (side[i] != side[j]) | (side[i] == 0)
        yield i[apart], j[apart]


def _links(ids: np.ndarray, partners: list[list[int]], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked documents of a group; pairs already connected aren't compared."""
    place = {d: i for i, d in enumerate(ids.tolist())}
    flat, back = np.unique(np.concatenate(sets), return_inverse=True)
    tokens = np.split(back, np.cumsum([len(s) for s in sets])[:-1])
    part, mark, found = np.arange(len(ids)), np.zeros(len(flat), bool), []
    for i, others in enumerate(partners):
        if not others:
            continue
        mark[tokens[i]] = True
        for j in (place[d] for d in others):
            if part[i] != part[j]:
                both = int(np.count_nonzero(mark[tokens[j]]))
                if 100 * both >= percent * (len(tokens[i]) + len(tokens[j]) - both):
                    part[part == part[j]] = part[i]
                    found.append((int(ids[i]), int(ids[j])))
        mark[tokens[i]] = False
    return found


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row of (doc_id, text): n_shingles and component_id, the smallest doc_id it is connected with by links.

    Null texts and texts without words have no shingles and link with nothing.
    Equal sets are one class, searched once, whatever its size. A doc_id that
    occurs on several rows is one document per row, all in one component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            sets = shingle_sets(piece["text"], width)
            listed = [_listed(s, common.value, percent) for s in sets]
            total = lambda salt, sets=sets: np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            keys = [k for k, _ in listed]
            at = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "n": [len(s) for s in sets], "d1": total(1), "d2": total(2), "keys": pa.ListArray.from_arrays(at, np.concatenate(keys).view(np.int64)), "need": [n for _, n in listed]})

    sets = checkpointed(docs.mapInArrow(describe, "doc_id long, n long, d1 long, d2 long, keys array<long>, need long"))
    classes = sets.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("class_id"), F.min_by("keys", "doc_id").alias("keys"), F.min("need").alias("need"))

    # Listed shingles that two classes share, rare ones first, gathered again by class: one with too few of them has no partner.
    rows = classes.select("class_id", "n", "need", F.explode("keys").alias("key"))
    often = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    lists = rows.join(often, "key").groupBy("class_id").agg(F.first("n").alias("n"), F.first("need").alias("need"), F.sort_array(F.collect_list(F.struct("size", "key"))).alias("keys")).where(F.size("keys") >= F.col("need"))
    # Partners share `need` of them, so the first one they share has need - 1 behind it: the most frequent ones need no group.
    first = F.slice("keys", F.lit(1), (F.size("keys") - F.col("need") + 1).cast("int"))
    member = lists.select("class_id", "n", "need", F.col("keys.key").alias("list"), F.posexplode(first).alias("place", "k"))
    blocks = F.ceil(F.col("k.size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    member = member.select("class_id", "n", "need", "list", "place", F.col("k.key").alias("key"), own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    member = member.select("class_id", "n", "need", "list", "place", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), F.signum(F.col("own") - F.col("other")).cast("int").alias("side"))
    group = ["key", "x", "y"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, group):
            table = table.combine_chunks()
            lists = table["list"].combine_chunks()
            at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            ids, n, need, place, side = (table[c].to_numpy() for c in ("class_id", "n", "need", "place", "side"))
            number = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            partners: dict[int, list[int]] = {}
            for i, j in candidates(number, side, place, n, need, at, lists.flatten().to_numpy(), percent):
                for a, b in zip(i.tolist(), ids[j].tolist(), strict=True):
                    partners.setdefault(a, []).append(b)
                for b in np.unique(j).tolist():
                    partners.setdefault(b, [])
            rows = np.array(sorted(partners), np.int64)
            out = table.select(["class_id", *group]).take(pa.array(rows))
            for batch in out.append_column("partners", pa.array([partners[i] for i in rows.tolist()], pa.list_(pa.int64()))).to_batches():
                yield batch

    found = member.repartition(*group).sortWithinPartitions(*group).mapInArrow(search, "class_id long, key long, x int, y int, partners array<long>")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, group):
            links = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                part = table.slice(a, b - a).combine_chunks()
                sets = shingle_sets(part["text"].combine_chunks(), width)
                links += _links(part["class_id"].to_numpy(), part["partners"].to_pylist(), sets, percent)
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    texts = found.join(docs.withColumnRenamed("doc_id", "class_id"), "class_id")
    links = texts.repartition(*group).sortWithinPartitions(*group).mapInArrow(verify, "a long, b long")
    joined = connected_components(links).withColumnRenamed("node", "class_id")

    component = classes.select("n", "d1", "d2", "class_id").join(joined, "class_id", "left").select("n", "d1", "d2", F.coalesce("component", "class_id").alias("component_id"))
    return sets.select("doc_id", "n", "d1", "d2").join(component, ["n", "d1", "d2"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
