"""Document fingerprints by randomised edit embedding.

All texts take the same random walk: at step j the walk writes the letter it
stands on, and a random bit shared by everyone, chosen by j and the letter, says
whether it moves on. Two walks that part at an edit soon meet again, so texts
at a small edit distance have writings at a small Hamming distance. A
fingerprint samples the writing, as many places between steps 2**k and 2**(k+1)
for every k, so that texts of any length are compared on the same places.
Candidates for near copies share a band of samples and are then verified.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.grouping import whole_groups
from cardiolens.llm.words import buffers, mix, slices
from cardiolens.session import checkpointed

#: Samples per stretch of the walk; the first stretch has FIRST steps and each next one is as long as all before.
SAMPLES, FIRST = 32, 64
#: Random bits repeat after this many steps.
CYCLE = 1 << 13
#: Samples in a band, and bands over two stretches; what is compared at once within a band.
BAND, BANDS, BLOCK = 8, 40, 512
BATCH_BYTES = 24 << 20
#: Text in one range of documents, about; small tables have as many ranges as shuffle partitions.
RANGE_BYTES = 128 << 20

_BANDS = np.array([np.random.default_rng(2000 + k).choice(2 * SAMPLES, BAND, replace=False) for k in range(BANDS)])
_MOVES = np.random.default_rng(7).integers(0, 2, (CYCLE, 256), dtype=np.uint8)


def _stretch(k: int) -> tuple[int, int]:
    return (0, FIRST) if k == 0 else (FIRST << (k - 1), FIRST << k)


def _places(k: int) -> np.ndarray:
    low, high = _stretch(k)
    return np.sort(np.random.default_rng(1000 + k).choice(high - low, SAMPLES, replace=False)) + low


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every code point of the texts as one of 256 letters, and the n + 1 offsets of the texts."""
    raw, rows = buffers(texts)
    starts = np.flatnonzero((raw & 0xC0) != 0x80)
    code = raw[starts]
    for extra, lead in enumerate((0xC0, 0xE0, 0xF0), 1):  # letters of two, three and four bytes
        at = np.flatnonzero(raw[starts] >= lead)
        code[at] = code[at] * np.uint8(31) + raw[starts[at] + extra]
    return code, np.searchsorted(starts, rows)


def walk(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprints of many texts at once: a row of samples per text, 0 where its walk has ended."""
    order = np.argsort(-sizes, kind="stable")
    order = order[: int(np.count_nonzero(sizes))]
    at, end = starts[order].astype(np.int64), (starts + sizes)[order].astype(np.int64)
    out, k, step = [np.zeros((len(sizes), SAMPLES), np.uint8)], 0, 0
    wanted = dict(zip(_places(0).tolist(), range(SAMPLES), strict=True))
    while len(order):
        if step == _stretch(k)[1]:
            k += 1
            wanted = dict(zip(_places(k).tolist(), range(SAMPLES), strict=True))
            out.append(np.zeros((len(sizes), SAMPLES), np.uint8))
        letter = codes[at]
        if (sample := wanted.get(step)) is not None:
            out[k][order, sample] = mix(letter.astype(np.uint64) + np.uint64(step << 8)) % np.uint64(15) + np.uint64(1)
        at += _MOVES[step % CYCLE][letter]
        step += 1
        left = at < end
        if not left.all():
            order, at, end = order[left], at[left], end[left]
    return np.hstack(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the longer walk on which two fingerprints agree, row by row; 1 for two empty texts."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    weight = np.repeat([_stretch(k)[1] - _stretch(k)[0] for k in range(width // SAMPLES)], SAMPLES)
    whole = ((a | b) > 0) @ weight
    return np.where(whole > 0, ((a == b) & (a > 0)) @ weight / np.maximum(whole, 1), 1.0)


def to_text(prints: np.ndarray) -> list[str]:
    """One hexadecimal digit per sample, without stretches that the walk didn't reach."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[prints]
    last = prints.shape[1] - np.argmax(prints[:, ::-1] > 0, axis=1)
    size = np.where(prints.any(1), -(-last // SAMPLES) * SAMPLES, 0).tolist()
    return [row[:n].tobytes().decode() for row, n in zip(digits, size, strict=True)]


def from_text(prints: list[str]) -> np.ndarray:
    width = max(map(len, prints), default=0)
    raw = np.frombuffer("".join(p.ljust(width, "0") for p in prints).encode(), np.uint8).reshape(len(prints), width)
    return np.where(raw > 57, raw - 87, raw - 48).astype(np.uint8)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every text; a null text is empty and has an empty fingerprint."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", BATCH_BYTES):
            codes, rows = letters(piece["text"])
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "n_chars": np.diff(rows), "fingerprint": to_text(walk(codes, rows[:-1], np.diff(rows)))})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(work, "doc_id long, n_chars long, fingerprint string")


def _bands(prints: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprint each band belongs to, and its hash.

    Bands come from the last two stretches and from the two before the last, so
    that texts whose lengths lie on both sides of a stretch's end share some. A
    band with a place that the walk didn't reach says little and is left out,
    but for texts so short that they have no others.
    """
    digits, last = from_text(prints), np.array([len(p) // SAMPLES - 1 for p in prints])
    digits = np.pad(digits, ((0, 0), (2 * SAMPLES, 0))).reshape(len(prints), -1, SAMPLES)
    owners, hashes = [], []
    for back in (0, 1):
        top = last - back
        own = np.arange(len(prints))
        pair = np.concatenate([digits[own, top + 1], digits[own, top + 2]], axis=1)[:, _BANDS]
        value = np.zeros(pair.shape[:2], np.uint64)
        for k in range(BAND):
            value = value << np.uint64(4) | pair[:, :, k]
        value = mix(value + (np.arange(len(_BANDS), dtype=np.uint64) << np.uint64(32)) + (top[:, None].astype(np.uint64) << np.uint64(48)))
        row, column = np.nonzero((pair > 0).all(2) | ((last[:, None] < 2) & (back == 0)))
        owners.append(row)
        hashes.append(value[row, column])
    return np.concatenate(owners), np.concatenate(hashes).view(np.int64)


def _joining(near: np.ndarray) -> list[tuple[int, int]]:
    """Of all near pairs (row, column), as many as are needed to connect what they connect."""
    rows, columns = near.shape
    part, found = np.arange(rows + columns), []
    for i in range(rows):
        at = np.flatnonzero(near[i])
        names, first = np.unique(part[rows + at], return_index=True)
        new = names != part[i]
        found += [(i, int(j)) for j in at[first[new]]]
        part[np.isin(part, names)] = part[i]
    return found


def near_copies(prints: DataFrame, least: float = 0.75) -> DataFrame:
    """Links (a, b, likeness), a > b, that connect near copies, for rows of (doc_id, fingerprint).

    Documents that share a band are compared. First all are held against the
    band's smallest doc_id; those unlike it are then compared with everyone in the
    band, in blocks, so a band with one large group of copies costs one comparison
    each. Pairs that links already connect may have no link of their own. Two
    texts at the least likeness share a band with a chance of about 95 % where
    their differences are spread evenly. Equal fingerprints are one class; empty
    texts link with nothing.
    """
    prints = prints.select(F.col("doc_id").cast("long").alias("doc_id"), "fingerprint").where("fingerprint != ''")
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            if x.num_rows:
                row, band = _bands(x["fingerprint"].to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": x["doc_id"].take(pa.array(row)), "band": band})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            if x.num_rows:
                yield pa.RecordBatch.from_pydict({"a": x["a"], "b": x["b"], "likeness": likeness(from_text(x["fingerprint"].to_pylist()), from_text(x["other"].to_pylist()))})

    bands = classes.mapInArrow(cut, "doc_id long, band long").distinct()
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("size")).where("size > 1")
    members = checkpointed(bands.join(leaders, "band").where("doc_id != b").withColumnRenamed("doc_id", "a"))
    text = lambda key, name: classes.select(F.col("doc_id").alias(key), F.col("fingerprint").alias(name))
    pairs = members.select("a", "b").distinct().join(text("a", "fingerprint"), "a").join(text("b", "other"), "b")
    first = checkpointed(pairs.mapInArrow(compare, "a long, b long, likeness double").where(F.col("likeness") >= least))

    # Whoever is unlike the leader meets the band's other members: blocks of the unlike against blocks of all.
    apart = members.join(first, ["a", "b"], "left_anti")
    sizes = apart.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("x_blocks"), F.ceil(F.first("size") / BLOCK).cast("int").alias("y_blocks")).where(F.first("size") > 2)
    block = lambda n: F.pmod(F.xxhash64("a"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = apart.join(sizes, "band").select("band", "a", block("x_blocks").alias("x"), every("y_blocks").alias("y"), F.lit(0).alias("side"))
    rows = rows.union(members.join(sizes, "band").select("band", "a", every("x_blocks").alias("x"), block("y_blocks").alias("y"), F.lit(1).alias("side")))
    group = ["band", "x", "y"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, group):
            ids, side = table["a"].to_numpy(), table["side"].to_numpy()
            prints, found = from_text(table["fingerprint"].to_pylist()), []
            for i, j in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                left, right = i + np.flatnonzero(side[i:j] == 0), i + np.flatnonzero(side[i:j] == 1)
                if len(left) and len(right):
                    alike = np.array([likeness(np.broadcast_to(prints[k], (len(right), prints.shape[1])), prints[right]) for k in left])
                    near = (alike >= least) & (ids[left][:, None] != ids[right])
                    found += [(max(ids[left[x]], ids[right[y]]), min(ids[left[x]], ids[right[y]]), alike[x, y]) for x, y in _joining(near)]
            a, b, c = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "likeness": pa.array(c, pa.float64())})

    rest = rows.join(text("a", "fingerprint"), "a").repartition(*group).sortWithinPartitions(*group).mapInArrow(search, "a long, b long, likeness double")
    copies = prints.join(classes.withColumnRenamed("doc_id", "b"), "fingerprint").where("doc_id != b").select(F.col("doc_id").alias("a"), "b", F.lit(1.0).alias("likeness"))
    return first.union(rest).union(copies).dropDuplicates(["a", "b"])


def with_next(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) dealt into ranges of doc_id and sorted, each range followed by the row after it.

    part: the range; extra: 1 for that borrowed row (after the last range, the table's first row).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    part = F.coalesce(F.array_position(F.transform(F.array(*map(F.lit, [*bounds, float("inf")])), lambda b: F.col("doc_id") < b), True), F.lit(1)).cast("int")
    dealt = docs.select("doc_id", "text", part.alias("part"), F.lit(0).alias("extra"))
    heads = [tuple(r) for r in dealt.groupBy("part").agg(F.min("doc_id")).orderBy("part").collect()]
    before = {first: heads[i - 1][0] for i, (_, first) in enumerate(heads)}
    if before:
        to = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        borrowed = docs.where(F.col("doc_id").isin(list(before))).dropDuplicates(["doc_id"])
        dealt = dealt.union(borrowed.select("doc_id", "text", to[F.col("doc_id")].cast("int"), F.lit(1)))
    return dealt.repartition(parts, "part").sortWithinPartitions("part", "extra", "doc_id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, whose last half is the next document's beginning.

    The last floor(n / 2) code points give way to as many of the next document
    in doc_id order, or all it has; after the last document comes the first.
    near_edited and near_next: likeness to the edited text and to the next document.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for piece in slices(batches, "text", BATCH_BYTES):
            if waiting is not None:
                piece = pa.Table.from_batches([waiting, piece]).combine_chunks().to_batches()[0]
            waiting = piece.slice(piece.num_rows - 1)
            texts, part, extra = piece["text"].to_pylist(), piece["part"].to_pylist(), piece["extra"].to_pylist()
            own = [i for i in range(len(texts) - 1) if not extra[i] and part[i] == part[i + 1]]
            if not own:
                continue
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
            codes, rows = letters(piece["text"])
            more, ends = letters(pa.array(edited, pa.string()))
            prints = walk(np.concatenate([codes, more]), np.concatenate([rows[:-1], ends[:-1] + len(codes)]), np.concatenate([np.diff(rows), np.diff(ends)]))
            base, changed, following = prints[own], prints[len(texts) :], prints[np.array(own) + 1]
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece["doc_id"].take(pa.array(own)), "n_chars": np.diff(rows)[own], "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": to_text(base), "edited_fingerprint": to_text(changed), "near_edited": likeness(base, changed), "near_next": likeness(base, following),
            })

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return with_next(texts).mapInArrow(work, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
