"""Benchmark decontamination with spaced seeds, in DataFrame operations only.

An item of n words of which r may differ is cut into r + 1 parts. However the
changes are spread, one part stays whole, so the parts are the seeds: where a
document has one, the words around it are compared with the item in order.

Longer seeds find an item whose pieces stand far apart. They are masks over
consecutive words that ignore some of them, so a replaced word does not hide a piece.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.session import stored

#: Seeds for pieces that stand apart. 1: the word counts, 0: it is ignored.
MASKS = ("11011011", "10110111")
#: Longest part of an item used as a seed, in words.
PART = 3
#: Share of an item's words that a document must have in place.
OVERLAP = 0.75
#: Seeds sent to every task at once, at most; more items are searched in blocks.
BROADCAST_SEEDS = 1_000_000
#: Words of a text that are searched together, at least.
STRETCH = 512


def words_of(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all characters beyond ASCII; a leading separator gives an empty first word."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def seed(words: Column, at: Column, mask: str) -> Column:
    """Hash of the words that the mask picks from place `at` on; null where the mask passes the end."""
    picked = [F.get(words, at + k) for k, bit in enumerate(mask) if bit == "1"]
    return F.when(at + len(mask) <= F.size(words), F.xxhash64(F.lit(mask), *picked))


def item_seeds(items: DataFrame) -> DataFrame:
    """item_id, item_at, mask and seed: the r + 1 parts of every item, and each of its places under MASKS."""
    part = F.least(F.lit(PART), F.floor(F.size("item") / (F.col("may_differ") + 1))).cast("int")
    parts = items.select("item_id", "item", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("may_differ"))).alias("k")).withColumn("item_at", F.col("k") * F.col("part"))
    places = items.select("item_id", "item", F.posexplode("item").alias("item_at", "word"))
    found = [parts.where(F.col("part") == n).select("item_id", "item_at", F.lit("1" * n).alias("mask"), seed(F.col("item"), F.col("item_at"), "1" * n).alias("seed")) for n in range(1, PART + 1)]
    found += [places.select("item_id", "item_at", F.lit(m).alias("mask"), seed(F.col("item"), F.col("item_at"), m).alias("seed")) for m in MASKS]
    return reduce(DataFrame.union, found).where("seed IS NOT NULL")


def common_in_order(item: Column, words: Column) -> Column:
    """Length of the longest common subsequence of two word arrays.

    Kept for every length: the earliest place in `words` where a common subsequence of that length ends.
    """
    places = F.transform(item, lambda w: F.filter(F.sequence(F.lit(1), F.size(words)), lambda p: F.get(words, p - 1) == w))

    def step(ends: Column, at: Column) -> Column:
        longer = lambda n: F.least(F.get(ends, n), F.array_min(F.filter(at, lambda p: p > F.get(ends, n - 1))))
        return F.filter(F.transform(F.sequence(F.lit(0), F.size(ends)), lambda n: F.when(n == 0, F.lit(0)).otherwise(longer(n))), lambda p: p.isNotNull())

    return F.size(F.aggregate(places, F.array(F.lit(0)), step)) - 1


def stretches(docs: DataFrame, step: int, margin: int) -> DataFrame:
    """A row per word with the words around it: doc_id, text_hash, base, words and _at, its place in them; base: the place of their first one in the text.

    A text is cut into stretches of `step` words with `margin` more on either
    side, so that the rows of a long text don't each carry all of it.
    """
    first = lambda at: F.greatest(at - margin, F.lit(0))
    # Word by word: in here, a slice would unpack the whole text for each stretch.
    around = lambda at: F.transform(F.sequence(first(at), F.least(at + step + margin, F.size("words")) - 1), lambda i: F.get("words", i))
    piece = lambda at: F.struct(at.alias("from"), first(at).alias("base"), around(at).alias("words"))
    whole = F.array(F.struct(F.lit(0).alias("from"), F.lit(0).alias("base"), F.col("words")))
    cut = F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(step)), piece)
    rows = docs.select("doc_id", "text_hash", F.inline(F.when(F.size("words") <= step, whole).otherwise(cut)))
    begin = F.col("from") - F.col("base")
    return rows.select("doc_id", "text_hash", "base", "words", F.explode(F.sequence(begin, F.least(begin + step, F.size("words")) - 1)).alias("_at"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, n_matched, overlap.

    docs: (doc_id, text); benchmark: (item_id, text). One row per document and
    item of which at least `overlap` of the words stand in the document in
    order. Every copy is found in which no more words than that leaves over are
    replaced, left out or put in; copies in pieces further apart are found
    where the masks fit the pieces. Null texts and items without a word match
    nothing. Repeated items are reported under each item_id.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    items = benchmark.select("item_id", F.filter(words_of(F.col("text")), lambda w: w != "").alias("item")).where(F.size("item") > 0)
    # The small addend keeps a product such as 0.3 * 10 from falling below the whole number.
    items = stored(items.withColumn("may_differ", F.least(F.floor(F.size("item") * (1 - overlap) + 1e-6), F.size("item") - 1).cast("int")), "items")
    placed = stored(item_seeds(items), "item-seeds")
    counts = {r["mask"]: r["count"] for r in placed.groupBy("mask").count().collect()}
    blocks = max(1, -(-sum(counts.values()) // BROADCAST_SEEDS))

    # A seed's item begins and ends at most so many words from it, words put in included.
    margin = max(items.agg(F.max(F.size("item") + F.col("may_differ"))).first()[0] or 0, *map(len, MASKS))
    places = stretches(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words")), max(STRETCH, margin), margin)
    found = places.select("doc_id", "text_hash", "base", "words", (F.col("base") + F.col("_at")).alias("at"), F.explode(F.array(*(seed(F.col("words"), F.col("_at"), m) for m in sorted(counts) or MASKS))).alias("seed"))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    shift, spare, size = F.col("at") - F.col("item_at"), F.col("may_differ"), F.size("item")
    start = F.greatest(shift - spare, F.lit(0))
    near = F.slice("words", start - F.col("base") + 1, shift + size + spare - start)
    hits = reduce(DataFrame.union, [found.join(F.broadcast(placed.where(block == k)), "seed") for k in range(blocks)]).join(items, "item_id")
    hits = hits.select("doc_id", "text_hash", "item_id", "item", "may_differ", shift.alias("shift"), F.col("mask").isin(*MASKS).alias("apart"), near.alias("near"))
    present = F.size(F.filter("item", lambda w: F.array_contains("near", w)))
    hits = stored(hits.where(F.col("apart") | (present >= size - spare)).select("doc_id", "text_hash", "item_id", "shift", "apart", "near"), "seed-hits")

    together = hits.where("NOT apart").select("doc_id", "item_id", "near").distinct().join(items, "item_id").select("doc_id", "item_id", common_in_order(F.col("item"), F.col("near")).alias("n"), size.alias("size"))
    # The words that stand at an item's places, taken together over all places where its seeds put it in a text.
    in_place = F.filter(F.sequence(F.lit(0), size - 1), lambda j: F.get("near", F.least(F.col("shift"), spare) + j) == F.get("item", j))
    laid = hits.where("apart AND doc_id IS NOT NULL").join(items, "item_id").select("doc_id", "text_hash", "item_id", size.alias("size"), in_place.alias("places"))
    laid = laid.groupBy("doc_id", "text_hash", "item_id", "size").agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"))
    matched = together.union(laid.select("doc_id", "item_id", "n", "size"))
    best = matched.groupBy("doc_id", "item_id").agg(F.max(F.struct((F.col("n") / F.col("size")).alias("overlap"), F.col("n").cast("long").alias("n_matched"))).alias("best"))
    return best.select("doc_id", "item_id", "best.n_matched", "best.overlap").where(F.col("overlap") >= overlap)
