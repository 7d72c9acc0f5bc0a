"""Upload checks, recovery of broken lines and stored respondent counts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardiolens.operators.ingest import classify_lines
from cardiolens.operators.uploads import check_uploads_on_arrival, overlapping_uploads
from cardiolens.plans.activity import RespondentSketches
from cardiolens.plans.prepare import save_lines
from cardiolens.plans.recovery import BorderlineRecovery
from cardiolens.session import work_path
from cardiolens.sources.codebook import Codebook
from test_lines import GOOD, LINE_SCHEMA, MANIFEST_SCHEMA, QUOTED

T0 = dt.datetime(2026, 3, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _manifest(spark, files):
    return spark.createDataFrame([(b, site, "a", t, False, False, None) for b, site, t in files], MANIFEST_SCHEMA)


def test_uploads_meet_the_answers_current_at_that_moment(spark):
    rng = random.Random(2)
    # Few distinct times, so that arrivals and uploads often fall together; versions arrive in any order and move between sites.
    answers = [(r, v, rng.choice([1, 1, 1, 2]), at(rng.randint(0, 20)), rng.choice(["Yes", "No", "yes", None])) for r in range(60) for v in range(1, rng.randint(2, 5))]
    files = [(b, rng.choice([1, 2, 3]), at(rng.randint(0, 20))) for b in range(30)]
    encoded = [(b, float(rng.random() < 0.3)) for b, _, _ in files for _ in range(rng.randint(0, 6))] + [(99, 1.0)]
    found = check_uploads_on_arrival(
        spark.createDataFrame(encoded, "batch_id long, heartDisease double"),
        _manifest(spark, files),
        spark.createDataFrame(answers + answers[:20], "response_id long, version int, site_id long, received_at timestamp_ntz, heartDisease string"),
        F.col("heartDisease") == "Yes",
    )
    want = set()
    for b, site, t in files:
        own = [y for x, y in encoded if x == b]
        current = {}
        for r, v, s, received, answer in answers:
            if received <= t and v > current.get(r, (0,))[0]:
                current[r] = (v, s, answer)
        known = [a for _, s, a in current.values() if s == site and a is not None]
        yes = known.count("Yes")
        if own:
            want.add((b, site, len(own), int(sum(own)), len(known), yes, round(sum(own) / len(own) - yes / len(known), 9) if known else None))
    assert {(*r[:6], None if r["gap"] is None else round(r["gap"], 9)) for r in found.collect()} == want


def test_overlapping_uploads_equal_all_pairs(spark):
    rng = random.Random(6)
    files = [(b, rng.choice([1, 1, 2]), T0) for b in range(40)]
    rows = []
    for b, _, _ in files:
        start, length = rng.randint(0, 25), rng.choice([0, 2, 5, 50])
        rows += [(b, rng.choice([at(start + rng.randint(0, length)), None]), at(rng.choice([200, 30])), f"text {rng.randint(0, 9)}") for _ in range(rng.randint(1, 6))]
    found = overlapping_uploads(spark.createDataFrame(rows, "batch_id long, collected_at timestamp_ntz, received_at timestamp_ntz, digest string"), _manifest(spark, files))
    spans = {}
    for b, site, _ in files:
        times = [c for x, c, r, _ in rows if x == b and c is not None and c <= r]
        if times:
            spans[b] = (site, min(times), max(times), {d for x, _, _, d in rows if x == b})
    want = set()
    for a, (site, first, last, texts) in spans.items():
        for b, (other, begins, ends, others) in spans.items():
            if a < b and site == other and first <= ends and begins <= last:
                want.add((site, a, b, (min(last, ends) - max(first, begins)).total_seconds() / 3600, len(texts & others)))
    assert len(want) > 20
    assert {tuple(r) for r in found.collect()} == want


BROKEN = QUOTED.replace('"', "")


@pytest.fixture
def ingested(spark):
    """Lines of which two are recoverable, and others that only look like it."""
    texts = [GOOD, BROKEN, QUOTED, BROKEN.replace("31.0", "abc"), BROKEN.replace(", borderline", ",borderline"), GOOD + ",x", BROKEN + ",x"]
    lines = spark.createDataFrame([(i, 5, 1, i, T0, T0, t) for i, t in enumerate(texts)], LINE_SCHEMA)
    manifest, root = _manifest(spark, [(5, 1, T0)]), work_path(spark, "recovery-test")
    save_lines(classify_lines(lines, manifest, Codebook.default()), root)
    return lines, manifest, BorderlineRecovery(spark, root, Codebook.default())


def _state(job):
    return sorted(r["id"] for r in job.encoded().collect()), sorted(r["id"] for r in job.quarantine().collect())


def test_recovery_moves_broken_lines_once(ingested):
    lines, manifest, job = ingested
    assert _state(job) == ([0], [1, 2, 3, 4, 5, 6])
    for _ in range(2):
        job.run(lines, manifest)
        assert _state(job) == ([0, 1, 2], [3, 4, 5, 6])
    assert sorted((r["id"], r["diabetic"], r["activity"], r["sleep"]) for r in job.recovered().collect()) == [(1, 0.0, 1.0, 6.0), (2, 0.0, 1.0, 6.0)]


def test_recovery_stopped_between_its_writes_goes_on(ingested, monkeypatch):
    lines, manifest, job = ingested

    def stop(_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(job, "release", stop)
        with pytest.raises(InterruptedError):
            job.run(lines, manifest)
    assert _state(job) == ([0, 1, 2], [1, 2, 3, 4, 5, 6])
    job.run(lines, manifest)
    assert _state(job) == ([0, 1, 2], [3, 4, 5, 6])


def test_respondent_sketches(spark):
    schema = "response_id long, site_id long, submitted_at timestamp_ntz"
    answers = spark.range(60_000).selectExpr("id % 40000 response_id", "id % 2 site_id", "timestamp_ntz'2026-03-01 12:00:00' + make_interval(0, 0, 0, cast(id % 50 as int)) submitted_at")
    sketches = RespondentSketches(spark, work_path(spark, "sketches-test"))
    sketches.add(answers, "first")
    folder = spark.read.parquet(sketches.root).inputFiles()
    late = spark.createDataFrame([(r, 0, at(12)) for r in range(100_000, 101_000)] + [(7, 9, at(500))], schema)
    for _ in range(2):  # the same delivery twice counts once
        sketches.add(late, "second")
    assert set(folder) <= set(spark.read.parquet(sketches.root).inputFiles())

    rows = answers.union(late.select("response_id", "site_id", "submitted_at")).selectExpr("response_id", "site_id", "cast(submitted_at as date) day").distinct().toPandas()
    found = sketches.trailing(28).collect()
    assert len(found) == len(rows[["site_id", "day"]].drop_duplicates())
    for r in found:
        own = rows[rows.site_id == r["site_id"]]
        recent = own[(own.day <= r["day"]) & (own.day > r["day"] - dt.timedelta(days=28))]
        assert r["respondents"] == pytest.approx((own.day == r["day"]).sum(), rel=0.05)
        assert r["respondents_28d"] == pytest.approx(recent.response_id.nunique(), rel=0.05)
    span = {r["site_id"]: r["respondents"] for r in sketches.between("2026-03-01", "2026-03-10").collect()}
    inside = rows[(rows.day >= dt.date(2026, 3, 1)) & (rows.day <= dt.date(2026, 3, 10))]
    assert span == pytest.approx(inside.groupby("site_id").response_id.nunique().to_dict(), rel=0.05)
