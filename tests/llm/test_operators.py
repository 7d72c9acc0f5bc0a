"""The training-data operators against plain re-statements, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from cardiolens.llm import bpe, decontamination, fingerprints, grouping, langid, licenses, ngram_join, substring_dedup, token_files, url_filter, warc
from cardiolens.llm.queries import tokenizer_bytes, tokenizer_source
from cardiolens.session import work_path

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, ids string, n long"


def make_texts(seed: int = 1) -> list[str | None]:
    """Made-up texts: near copies, exact copies, shared passages, a very long one, blanks and nulls."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Öl", "the", "License"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(120), text(60)
    out: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two three", base, base, base.replace(" ", "\n", 3), text(5000)]
    for _ in range(12):
        own = base.split()
        for _ in range(rng.randint(1, 5)):
            own[rng.randrange(len(own))] = "changed"
        out.append(" ".join(own))
    return out + [text(30) + " " + passage + " " + text(rng.randint(0, 40)) for _ in range(5)] + [text(rng.randint(1, 90)) for _ in range(20)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(i * 3, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_similar_documents(docs, texts, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [WORD.findall((t or "").translate(lower)) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    got = by_id(ngram_join.similar_documents(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {3 * i: (len(s), 3 * part[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_documents(empty).count() == 0


def test_signature_tree_finds_all_near_pairs():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 60, 40, dtype=np.uint64))
    lists = [np.sort(rng.choice(base, 30, replace=False)) if i % 2 else np.unique(rng.integers(0, 1 << 60, 30, dtype=np.uint64)) for i in range(150)]
    sizes, needs = np.array([len(t) for t in lists]), np.full(150, 20)
    marks = np.array([np.isin(np.unique(np.concatenate(lists)), t) for t in lists])
    got = {tuple(sorted(p)) for p in zip(*ngram_join.SignatureTree(marks, sizes, needs).pairs(75), strict=True)}
    want = {(i, j) for i in range(150) for j in range(i + 1, 150) if len(np.intersect1d(lists[i], lists[j])) >= 20}
    assert want and want <= got


def test_candidates_are_found_once_over_all_groups():
    rng = np.random.default_rng(5)
    lists = [rng.choice(60, 12, replace=False) if i % 3 else np.arange(i % 12, i % 12 + 12) for i in range(90)]
    lists = [np.sort(t).astype(np.int64) for t in lists]
    rows = sorted((int(key), i, place) for i, t in enumerate(lists) for place, key in enumerate(t[: len(t) - 5]))
    key, row, place = map(np.array, zip(*rows, strict=True))
    group, ones = np.unique(key, return_inverse=True)[1], np.ones(len(rows), np.int64)
    at, listed = np.arange(len(rows) + 1) * 12, np.concatenate([lists[i] for i in row])
    found = [tuple(sorted((int(row[a]), int(row[b])))) for i, j in ngram_join.candidates(group, 0 * ones, place, 12 * ones, 6 * ones, at, listed, 75) for a, b in zip(i, j, strict=True)]
    want = {(i, j) for i in range(90) for j in range(i + 1, 90) if len(np.intersect1d(lists[i], lists[j])) >= 6}
    assert want and sorted(found) == sorted(want)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in grouping.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[i] == 100 for i in range(101, 160))


@pytest.mark.parametrize("group", [2000, 1])
def test_repeated_passages(docs, texts, empty, monkeypatch, group):
    """Both ways to follow a phrase: in a suffix tree, and as whole windows where a group would be too large."""
    monkeypatch.setattr(substring_dedup, "GROUP", group)
    seen, want = {}, {}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        gone = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[3 * i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = by_id(substring_dedup.remove_repeats(docs))
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in got.items()} == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_bpe_equals_the_tokenizers_library(docs, texts, empty):
    from tokenizers import Tokenizer

    source = tokenizer_source("word_bpe_49k.json")
    codec, library, rng = bpe.BpeCodec(source), Tokenizer.from_str(source), random.Random(2)
    letters = [*"abcdeABΣİéß \n\t'.,!?09中🙂", "<|endoftext|>", "'ve", "tion"]
    odd = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(2000)]
    ids, counts = codec.encode(pa.array(odd))
    want = [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert [bytes(t).decode() for t in codec.decoded.join(ids, counts)] == [library.decode(x, skip_special_tokens=False) for x in want]
    assert by_id(bpe.round_trip(docs, source))[0].n_tokens == 0
    assert by_id(bpe.encode_documents(docs, source))[18].ids == library.encode(texts[6], add_special_tokens=False).ids
    assert bpe.round_trip(empty, source).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    source = tokenizer_source("byte_bpe_50k.json")
    want = [[*e.ids, 0] for e in Tokenizer.from_str(source).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    folder = work_path(spark, "test-tokens")
    shards = token_files.write_token_files(docs, folder, source, shards=3)
    got = token_files.read_token_files(shards, folder).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(3 * i, len(x)) for i, x in enumerate(want)]
    assert [r.start for r in got] == np.cumsum([0, *map(len, want[:-1])]).tolist()
    first = shards.orderBy("start").first()
    assert token_files.Shard(folder, first.path).document(3).tolist() == want[3]
    assert token_files.token_file_index(empty, source).count() == 0


def test_elias_fano_gives_every_value():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000_000, 70_000))
    code = token_files.EliasFano.of(values)
    assert (code.values() == values).all() and [code.select(i) for i in range(0, 70_000, 997)] == values[::997].tolist()
    assert len(code.low) + len(code.high) < 2 * len(values)


def test_licences(docs, empty, spark):
    rows = [(1, "Released under the MIT License. mit license"), (2, "x " + licenses.TEMPLATES["bsd"].upper()), (3, None), (4, "general public public license"), (5, "apache\nlicense")]
    got = by_id(licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for _, r in sorted(got.items())] == [(2, 3, 5, "mit"), (0, None, None, "bsd"), (0, None, None, ""), (0, None, None, ""), (1, 0, 0, "apache")]
    assert licenses.scan_licences(docs).count() == docs.count() and licenses.scan_licences(empty).count() == 0


def test_licence_notices_must_stand_together(spark):
    """A whole notice is found with its span, changed and interrupted ones too; the same words scattered or in reverse order are none."""
    notice = licenses.TEMPLATES["mit"].split()
    parts = [notice[i : i + 4] for i in range(0, len(notice), 4)]
    far = [w for p in parts for w in [*p, *["tree"] * 1000]]
    backwards = [w for p in reversed(parts) for w in [*p, "tree"]]
    changed = [*notice[:15], "changed", *notice[16:30], *["tree"] * 20, *notice[30:]]
    rows = [(1, ["tree"] * 5 + notice + ["tree"]), (2, far), (3, backwards), (4, changed), (5, notice[:12]), (6, (notice + ["tree"] * 50) * 3)]
    got = by_id(licenses.scan_licences(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")))
    assert {i: r.labels for i, r in got.items()} == {1: "mit", 2: "", 3: "", 4: "mit", 5: "", 6: "mit"}
    n = len(notice)
    assert [tuple(s) for s in got[1].spans] == [("mit", 5, 4 + n, 1.0)]
    assert [(s.first_word, s.last_word) for i in (4, 6) for s in got[i].spans] == [(0, n + 19), (0, n - 1)]
    assert got[2].score < 0.1 and got[3].score < 0.2


def test_languages_on_held_out_texts(spark, data_dir, empty):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = langid.train(docs.where("doc_id % 2 = 0"), tokenizer_bytes("piece_bpe_32k.model"), 100)
    found = langid.identify(docs.where("doc_id % 2 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 34 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in langid.identify(odd, model).collect()} == {"und"}
    assert langid.identify(empty, None).count() == 0


def test_fingerprints(docs, texts, empty):
    got = by_id(fingerprints.edited_fingerprints(docs))
    plain = [t or "" for t in texts]
    for i, (t, after) in enumerate(zip(plain, plain[1:] + plain[:1], strict=True)):
        edited = t[: len(t) - len(t) // 2] + after[: len(t) // 2]
        assert (got[3 * i].n_chars, got[3 * i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert got[18].fingerprint == got[21].fingerprint and fingerprints.edited_fingerprints(empty).count() == 0
    near = {(r.a, r.b) for r in fingerprints.near_copies(fingerprints.fingerprints(docs)).collect()}
    assert (21, 18) in near and all(a > b for a, b in near)


@pytest.mark.parametrize("block", [512, 7])
def test_near_copies_against_all_pairs(spark, monkeypatch, block):
    """Texts with one reworked copy each, all behind one shared beginning, and a large group of copies."""
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    rng = random.Random(8)
    letter = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    start, texts = letter(40), ["", "ab", "ab"]
    for _ in range(240):
        own = list(start + letter(rng.randint(100, 1500)))
        texts.append("".join(own))
        for _ in range(len(own) // rng.choice([30, 40, 80])):
            own[rng.randrange(len(own))] = rng.choice(["", "x", "yz"])
        texts.append("".join(own))
    texts += [texts[3] + str(i) for i in range(60)]
    prints = fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = sorted(map(tuple, prints.select("doc_id", "fingerprint").collect()))
    every = fingerprints.from_text([p for _, p in rows])
    near = {(i, j) for i in range(1, len(rows)) for j in np.flatnonzero(fingerprints.likeness(np.broadcast_to(every[i], (i, every.shape[1])), every[:i]) >= 0.75).tolist() if rows[i][1]}
    links = fingerprints.near_copies(prints)
    found = {(r.a, r.b) for r in links.collect()}
    part = {r.node: r.component for r in grouping.connected_components(links).collect()}
    met = {(a, b) for a, b in near if part.get(a, a) == part.get(b, b)}
    pairs = {(a, b) for a, b in near if 3 <= b and a < 483}
    assert found <= near and (2, 1) in found and len(found) < len(near) / 2
    assert len(pairs) > 100 and len(pairs & met) >= 0.9 * len(pairs) and near - pairs - {(2, 1)} <= met


def test_archives_of_any_number_of_pages_have_a_sample():
    for pages in (0, 400, 10**6, 10**9, 10**13):
        expected = pages * (warc.sample_limit(pages) + 1) / 2**63
        assert expected == pytest.approx(min(pages, warc.SAMPLE_PAGES), rel=1e-3)


def test_archives(spark):
    """Made-up pages: equal, empty and null payloads, and a URL with a line break."""
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "long " * 20_000)]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [(r.record_type, r.refers_to, r.payload_bytes) for _, r in sorted(got.items())] == [("revisit", 2, 9), ("response", None, 9), ("revisit", 4, 0), ("response", None, 0), ("response", None, 100_000)]
    record = warc.make_record(1, "u", b"text", None, "2026-01-01T00:00:00Z")
    for broken in (record[:-5], record.replace(b"text", b"texd"), b"WARC/1.1\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.parse_record(broken)


def test_urls(spark):
    rows = [(1, "http://Sub.Example.com/en/x?q"), (2, "https://a.org/casino/poker"), (3, "https://a.org/casino"), (4, None), (5, "https://essex.org/"), (6, "http://xxx.org")]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), [("allow", "com/"), ("block", "example.com/en/")])
    assert [(r.host, r.rule, r.verdict) for r in got.orderBy("page_id").collect()] == [("sub.example.com", "example.com/en/", "block"), ("a.org", None, "block"), ("a.org", None, "allow"), ("", None, "allow"), ("essex.org", None, "allow"), ("xxx.org", None, "block")]


def test_benchmark_items_with_replaced_words(spark, docs, empty):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
    changed = [w if k not in (4, 13) else "other" for k, w in enumerate(item)]
    rows = [(1, "so: " + " ".join(item).upper()), (2, "so " + " ".join(changed) + " on"), (3, " ".join(item[:9])), (4, None), (5, " ".join(reversed(item)))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id, r.n_matched) for r in got.collect()) == [(1, 7, 20), (2, 7, 18)]
    assert decontamination.find_leaks(empty, benchmark).count() == 0 and decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_with_a_quarter_of_the_words_changed(spark):
    """Made-up items of 1 to 40 words; a quarter of the words replaced evenly, at random, or some left out or put in instead."""
    rng, items, rows, want = random.Random(3), [], [], {}
    for n in range(1, 41):
        words = [f"w{n}x{k}" for k in range(n)]
        items.append((n, " ".join(words)))
        for places in [range(3, n, 4), *(rng.sample(range(n), n // 4) for _ in range(6))]:
            for change in ("other", "", "{} more"):
                text = [change.format(w) if k in places else w for k, w in enumerate(words)]
                want[len(rows), n] = n - (0 if "{" in change else n // 4)
                rows.append((len(rows), "before it " + " ".join(text) + " after it"))
    rows.append((len(rows), "w8x0 w8x1 " + "apart " * 20 + "w8x2 w8x3 " + "apart " * 20 + "w8x4 w8x5"))
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.n_matched for r in found.collect()} == want


def test_benchmark_items_in_a_long_text(spark):
    """A made-up text of 4000 words with an item across each place where texts are cut; no row carries all of it."""
    item = [f"i{k}" for k in range(20)]
    text = [f"w{k}" for k in range(4000)]
    for n, at in enumerate(range(decontamination.STRETCH, 4000, decontamination.STRETCH)):
        text[at - 3 * n : at - 3 * n + 20] = [f"{n}{w}" for w in item]
    items = [(n, " ".join(f"{n}{w}" for w in item)) for n in range(7)]
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.item_id, r.n_matched) for r in found.collect()) == [(n, 20) for n in range(7)]
    rows = decontamination.stretches(docs.selectExpr("doc_id", "0L AS text_hash", "split(text, ' ') AS words"), decontamination.STRETCH, 25).collect()
    assert sorted(r.base + r._at for r in rows) == list(range(4000)) and all(r.words[r._at] == text[r.base + r._at] for r in rows)
    assert max(len(r.words) for r in rows) <= decontamination.STRETCH + 50
