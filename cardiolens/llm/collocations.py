"""Phrases whose words stand together more often than chance, per language, by shard-wise mining.

The corpus is mined in shards. A phrase with ``support`` places in the whole
corpus has at least its share of them in one shard (a shard with a tenth of a
language's words needs a tenth of the support), so the phrases that are frequent
in some shard include all that are frequent overall. Each shard is mined
completely, from single words upwards: a longer phrase can only be frequent
where both of its shorter halves are. A second pass then counts every phrase of
the union in all shards, which gives exact counts.

Asking for a little less than the share makes the union much smaller. A shard
reports phrases with more than ``SLACK`` of their share, and where a phrase isn't
reported it has SLACK of the share at most. So one that is frequent overall must
exceed these limits by (1 - SLACK) * support in the shards that report it; the
others, frequent in a shard or two by chance, drop out. A task reports for all its
shards together: it adds up their counts one length at a time, so that a phrase
rare in the task is dropped before any longer one is made of it.

In a very large corpus a task's share falls to a place or two, which nearly every
phrase of its text has. Phrases are then counted one length at a time over the
whole corpus, and only those whose shorter parts are frequent there, so a task
holds and reports the phrases of one length in one shard.

The union reaches the second pass as a bitmap of fixed size that holds a bit per
phrase. A phrase that shares another one's bit is counted for nothing, but
exactly, so its size changes the work and never the result.

Pieces of text end at stops, commas and line breaks; no phrase crosses them. A
phrase is scored by the cut that explains it best: with a places of the phrase,
l of its first part, r of its rest and n words in the language, 1000 * a * n / (l * r).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.llm.words import Words, mix, ragged, slices
from cardiolens.session import stored

#: Between words: space and tab. Between pieces: stops, commas and line breaks.
STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = STOPS.copy()
SEPARATORS[[0x20, 0x09]] = True

#: Share of its proportional support that a phrase must pass in a shard to be reported.
SLACK = 0.75
#: Reported excesses are whole numbers of this fraction of a place, rounded up.
PARTS = 1024
#: A shard is mined in memory and holds about this many bytes of text.
SHARD_BYTES = 16 << 20
#: A task goes through about this many shards and adds up their counts.
SHARDS_TOGETHER = 6
#: Where a task's share of the support is fewer places than this, each length is counted by itself.
LEAST_SHARE = 2
#: Counts that such a task holds before it passes them on.
HELD_ROWS = 1_000_000
#: Bits of the bitmap that names the phrases to count: a power of two, 8 MB.
FILTER_BITS = 1 << 26
#: Bits in one row of Spark's bitmap aggregates.
BITMAP_ROW = 1 << 15


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a place, and the count, of each distinct key; the number of every place's key)."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    del ordered
    starts = np.flatnonzero(new)
    number = np.empty(len(keys), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[starts], np.diff(np.append(starts, len(keys))), number


def marked(phrase: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Phrase numbers by word, with -1 for those that are not chosen."""
    return np.where(np.append(chosen, False)[phrase], phrase, np.int32(-1))


class Shard:
    """Texts of one language as numbered words; the given columns are used up.

    words: the number of each word, in order. joined: whether the next word
    belongs to the same piece of text. hashes, data, at, size: hash and bytes
    (with a space after them) of each distinct word.
    """

    def __init__(self, columns: list[pa.Array]):
        numbers, joined, known, data, size = [], [], [], [], []
        while columns:
            column = columns.pop()
            words = Words(column, SEPARATORS, lower=True)
            if not len(words):
                continue
            stops = np.cumsum(STOPS[words.raw], dtype=np.int32)[words.starts]
            rows = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(words.first))
            hashes = words.hashes()
            joined.append(np.append((stops[1:] == stops[:-1]) & (rows[1:] == rows[:-1]), False))
            sample, _, number = distinct(hashes)
            numbers.append(number)
            known.append(hashes[sample])
            size.append(words.ends[sample] - words.starts[sample] + 1)
            text = np.append(words.raw, np.uint8(0x20))[ragged(words.starts[sample], size[-1])]
            text[np.cumsum(size[-1]) - 1] = 0x20
            data.append(text)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        self.joined, size = join(joined, bool), join(size, np.int64)
        self.hashes, sample = np.unique(join(known, np.uint64), return_index=True)
        self.data, self.at, self.size = join(data, np.uint8), (np.cumsum(size) - size)[sample], size[sample]
        # Looked up once per distinct word of a column, not for each of its places.
        self.words = join([np.searchsorted(self.hashes, h).astype(np.int32)[number] for h, number in zip(known, numbers, strict=True)], np.int32)

    def count(self, length: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(the number of the phrase of ``length`` words that begins at each word, a place and the count of each number).

        The number is -1 where no phrase begins. shorter: the numbers for one word
        less; phrases are made up of those that have one. It is None for single words.
        """
        n = len(self.words)
        if shorter is None:
            first = np.zeros(len(self.hashes), np.int64)
            first[self.words] = np.arange(n)
            return np.append(self.words, np.int32(-1)), first, np.bincount(self.words, minlength=len(first))
        # One word longer: a phrase begins here and another at the next word, in the same piece of text.
        places = np.flatnonzero((shorter[:-1] >= 0) & (shorter[1:] >= 0) & self.joined)
        first, counts, number = distinct(shorter[places].astype(np.int64) * len(self.hashes) + self.words[places + length - 1])
        phrase = np.full(n + 1, -1, np.int32)
        phrase[places] = number
        return phrase, places[first], counts

    def phrases(self, longest: int, keep: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, a place, count) of the distinct phrases of each length that ``keep`` chooses.

        keep(counts, places, length) marks phrases; only marked ones make up longer ones.
        """
        phrase = None
        for length in range(1, longest + 1):
            phrase, first, counts = self.count(length, phrase)
            if not len(first):
                return
            chosen = keep(counts, first, length)
            yield length, first[chosen], counts[chosen]
            phrase = marked(phrase, chosen)

    def texts(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin at the given places, joined by single spaces."""
        each = self.words[ragged(first, np.full(len(first), length))]
        size = self.size[each]
        ends = np.cumsum(size)[length - 1 :: length]
        data = np.delete(self.data[ragged(self.at[each], size)], ends - 1)
        offsets = np.append(0, ends - np.arange(1, len(ends) + 1)).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))

    def keys(self, lang: str, first: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit key of each phrase, the same in every shard."""
        total = np.full(len(first), zlib.crc32(lang.encode()) * 8 + length, np.uint64)
        for k in range(length):
            total = mix(total) + self.hashes[self.words[first + k]]
        return mix(total).astype(np.int64)


def shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[str, Shard]]:
    """A task's texts by language, in shards of about ``limit`` bytes at most."""
    waiting: dict[str, list[pa.Array]] = {}
    size = 0
    for part in slices(batches, "text", min(limit, 1 << 20)):
        codes = part["lang"].dictionary_encode()
        for k, lang in enumerate(codes.dictionary.to_pylist()):
            waiting.setdefault(lang, []).append(part["text"].filter(pa.array(codes.indices.to_numpy() == k)))
        size += part["text"].nbytes
        if size >= limit:
            yield from ((lang, Shard(waiting.pop(lang))) for lang in list(waiting))
            size = 0
    yield from ((lang, Shard(waiting.pop(lang))) for lang in list(waiting))


def count_words(texts: DataFrame) -> DataFrame:
    """Words and bytes of text per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n = np.diff(Words(part["text"], SEPARATORS).first)
            yield pa.RecordBatch.from_pydict({"lang": part["lang"], "n": n, "size": pc.binary_length(part["text"]).cast("int64")})

    return texts.mapInArrow(count, "lang string, n long, size long").groupBy("lang").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))


@dataclass(frozen=True)
class Mining:
    """support: places a phrase needs in the corpus. longest: words in a phrase. shard_bytes, filter_bits: see above."""

    support: int = 100
    longest: int = 5
    shard_bytes: int = SHARD_BYTES
    filter_bits: int = FILTER_BITS


def frequent_together(lang: str, group: list[Shard], limit: float, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all phrases with more than ``limit`` places in the shards together."""
    share = limit / max(1, sum(len(shard.words) for shard in group))
    found, phrases = [], [None] * len(group)
    for length in range(1, longest + 1):
        keys, counts, likely = [], [], []
        for k, shard in enumerate(group):
            phrases[k], first, own = shard.count(length, phrases[k])
            keys.append(shard.keys(lang, first, length))
            counts.append(own)
            # What passes the limit in all shards together passes its share of it in one of them.
            likely.append(keys[k][own > share * len(shard.words) - 1e-6])
        likely = np.append(np.unique(np.concatenate(likely)), np.iinfo(np.int64).max)
        total = np.zeros(len(likely))
        for k, own in enumerate(counts):
            at = np.searchsorted(likely[:-1], keys[k]).astype(np.int32)
            # The last place stands for all others.
            keys[k] = np.where(likely[at] == keys[k], at, np.int32(len(likely) - 1))
            total += np.bincount(keys[k], own, len(likely))
        total[-1] = 0
        enough = total > limit
        found.append((likely[enough], total[enough]))
        phrases = [marked(phrase, enough[at]) for phrase, at in zip(phrases, keys, strict=True)]
    keys, counts = zip(*found, strict=True)
    return np.concatenate(keys), np.concatenate(counts)


def frequent_somewhere(texts: DataFrame, totals: dict[str, int], mining: Mining) -> DataFrame:
    """Bitmap places of a superset of the phrases with enough places in the corpus."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(held: dict[str, list[Shard]]) -> Iterator[pa.RecordBatch]:
            for lang in list(held):
                group = held.pop(lang)
                limit = SLACK * mining.support * sum(len(s.words) for s in group) / max(1, totals[lang])
                keys, counts = frequent_together(lang, group, limit, mining.longest)
                yield pa.RecordBatch.from_pydict({"key": keys, "excess": np.ceil((counts - limit) * PARTS).astype(np.int64)})

        held: dict[str, list[Shard]] = {}
        for lang, shard in shards(batches, mining.shard_bytes):
            if len(held.get(lang, ())) > SHARDS_TOGETHER:
                yield from report(held)
            held.setdefault(lang, []).append(shard)
        yield from report(held)

    reported = texts.mapInArrow(mine, "key long, excess long").groupBy("key").agg(F.sum("excess").alias("excess"))
    enough = int((1 - SLACK) * mining.support * PARTS) - 1  # less by one for rounded sums
    return reported.where(F.col("excess") >= enough).select(F.pmod("key", F.lit(mining.filter_bits)).alias("bit"))


def named(bits: np.ndarray, lang: str, shard: Shard, first: np.ndarray, length: int) -> np.ndarray:
    """Whether a bitmap names the phrases of ``length`` words that begin at the given places."""
    bit = shard.keys(lang, first, length) & (8 * len(bits) - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def frequent_of_length(texts: DataFrame, length: int, shorter: np.ndarray, mining: Mining) -> DataFrame:
    """Bitmap places of the phrases of one length with enough places in the corpus; the bitmap names the shorter ones."""
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches, mining.shard_bytes):
            keep = lambda counts, first, n, lang=lang, shard=shard: named(known.value, lang, shard, first, n) if n < length else np.ones(len(first), bool)
            for n, first, counts in shard.phrases(length, keep):
                for k in range(0, len(first) if n == length else 0, 100_000):
                    yield pa.RecordBatch.from_pydict({"key": shard.keys(lang, first[k : k + 100_000], n), "f": counts[k : k + 100_000]})

    counted = texts.mapInArrow(count, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
    return counted.where(F.col("f") >= mining.support).select(F.pmod("key", F.lit(mining.filter_bits)).alias("bit"))


def bitmap(bits: DataFrame, size: int) -> np.ndarray:
    """The bitmap with all given bits set; its size does not depend on their number."""
    place = F.col("bit") + 1
    rows = bits.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    whole = np.zeros(size // 8, np.uint8)
    for r in rows.toLocalIterator():
        at = (r["row"] - 1) * BITMAP_ROW // 8
        whole[at : at + BITMAP_ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    return whole


def merged(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Counts of the same phrase added up."""
    if not parts:
        return []
    total = pa.Table.from_batches(parts).group_by(["lang", "phrase", "length"]).aggregate([("f", "sum")])
    return total.rename_columns(["lang", "phrase", "length", "f"]).to_batches(100_000)


def phrases_to_count(texts: DataFrame, totals: dict[str, int], size: int, mining: Mining) -> np.ndarray:
    """Bitmap of the phrases with enough places in the corpus, and of some others; size: bytes of text."""
    if SLACK * mining.support * SHARDS_TOGETHER * mining.shard_bytes >= LEAST_SHARE * size:
        return bitmap(frequent_somewhere(texts, totals, mining), mining.filter_bits)
    chosen = np.zeros(mining.filter_bits // 8, np.uint8)
    for length in range(1, mining.longest + 1):
        chosen = chosen | bitmap(frequent_of_length(texts, length, chosen, mining), mining.filter_bits)
    return chosen


def phrase_counts(texts: DataFrame, chosen: np.ndarray, mining: Mining) -> DataFrame:
    """(lang, phrase, length, f) of the phrases that the bitmap names and that have enough places, counted exactly."""
    named_bits = texts.sparkSession.sparkContext.broadcast(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held = named_bits.value, []
        for lang, shard in shards(batches, mining.shard_bytes):
            keep = lambda _, first, length, lang=lang, shard=shard: named(bits, lang, shard, first, length)
            for length, first, counts in shard.phrases(mining.longest, keep):
                for k in range(0, len(first), 100_000):
                    some = shard.texts(first[k : k + 100_000], length)
                    held.append(pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(some)), "phrase": some, "length": np.full(len(some), length, np.int32), "f": counts[k : k + 100_000]}))
            if sum(len(b) for b in held) > HELD_ROWS:
                held = merged(held)
                if sum(len(b) for b in held) > HELD_ROWS // 2:
                    yield from held
                    held = []
        yield from merged(held)

    counted = texts.mapInArrow(count, "lang string, phrase string, length int, f long")
    return counted.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f")).where(F.col("f") >= mining.support)


def score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)) of whole-number columns, exact where the products pass 64 bits."""
    return F.expr(f"(1000BD * cast({a} as decimal(18,0)) * cast({n} as decimal(15,0))) div (cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))")


def mine_collocations(docs: DataFrame, mining: Mining = Mining(), top: int = 2000) -> DataFrame:
    """The best-scored phrases of two words and more per language of documents (text, lang).

    Result: lang, rank (from 1), phrase, a, l, r, n and score. Of equal scores
    the more frequent phrase comes first, then the lower one in byte order; of a
    phrase's cuts the lowest-scored counts, then the earliest. A phrase that never
    stands outside a longer one is left out. A null lang is ``und``, a null text is
    empty, repeated documents count each time, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = count_words(texts).collect()
    totals = {r["lang"]: r["n"] for r in found}
    size = sum(r["size"] for r in found)
    text_tasks = size // (SHARDS_TOGETHER * mining.shard_bytes)
    # The more text a task goes through, the fewer phrases are frequent in one of them only.
    texts = texts.coalesce(max(2 * spark.sparkContext.defaultParallelism, text_tasks))
    chosen = phrases_to_count(texts, totals, size, mining)
    counts = stored(phrase_counts(texts, chosen, mining), "phrase-counts")
    phrases = counts.where("length > 1")

    words = F.split("phrase", " ")
    parts = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    inside = phrases.where("length > 2").select("lang", F.explode(F.array(parts(F.lit(1), F.col("length") - 1), parts(F.lit(2), F.col("length") - 1))).alias("phrase"), F.col("f").alias("f_longer"))
    # A part is at least as frequent as the whole, so one word more shows whether any longer phrase is as frequent.
    inside = inside.groupBy("lang", "phrase").agg(F.max("f_longer").alias("f_longer"))
    own = phrases.join(inside, ["lang", "phrase"], "left").where("f_longer is null or f_longer < f")

    cuts = own.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"), "length")
    cuts = cuts.select("lang", "phrase", "a", "k", parts(F.lit(1), F.col("k")).alias("first"), parts(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    side = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
    n = spark.createDataFrame(list(totals.items()) or [("und", 0)], "lang string, n long")
    cuts = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).join(F.broadcast(n), "lang")
    cuts = cuts.withColumn("score", score("a", "n", "l", "r"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
