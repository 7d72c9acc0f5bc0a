"""The corpus pipeline and each of its stages on made-up documents, odd ones included."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def made_up(seed: int = 9) -> tuple[list[tuple], str]:
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["river", "stone", "walks", "under", "green", "seven", "light", "old"]) + str(rng.randint(0, 99)) for _ in range(n))
    base, passage, item = text(150), text(70), text(30)
    texts = [base, base, base + " end", None, "", " 12 ", text(40) + " " + passage, text(50) + " " + passage + " " + text(9), text(20) + " " + item + " " + text(20), text(200)]
    return [(10 * i, t, None if i % 3 == 0 else "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)], item


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, (rows, item) = str(tmp_path_factory.mktemp("corpus")), made_up()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline(spark, folder):
    rows, _ = made_up()
    kept = {r["doc_id"]: len(r["ids"]) for r in corpus_pipeline.run(spark, folder).collect()}
    # Without a letter, near copies, and the benchmark item's document are gone; the repeated passage is cut.
    assert sorted(kept) == [0, 60, 70, 90]
    assert kept[70] < 0.7 * kept[60]
    assert len(rows) == 10


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stage_keeps_the_columns(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for table in (docs, docs.union(docs.where("doc_id = 90")), docs.limit(0)):
        found = stage[1](spark, table, folder)
        assert found.dtypes == docs.dtypes
        ids = [r["doc_id"] for r in found.collect()]
        assert (90 in ids) == (table.count() > 0)
