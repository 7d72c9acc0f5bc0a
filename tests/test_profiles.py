"""Streaming line profiles: each works out and keeps only what it needs, and counts every line once."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from cardiolens.sources.tables import table
from cardiolens.streaming import jobs, profiles
from cardiolens.streaming.lines import LINE_SCHEMA

GOOD = "No,16.6,Yes,No,No,3.0,30.0,No,Female,55-59,White,Yes,Yes,Very good,5.0,Yes,No,Yes"
NOON = datetime(2026, 3, 1, 12)


def _landed(spark) -> str:
    """Made-up lines of one site: good, short, with a bad number, empty, repeated, and without a collection time."""
    texts = [GOOD, GOOD.replace("No", "Yes", 1), "No,16.6", GOOD.replace("16.6", "x"), "", None, GOOD, GOOD]
    rows = [(i, 1, 7, i, NOON + timedelta(minutes=i), NOON + timedelta(hours=1), t) for i, t in enumerate(texts, 1)]
    rows[6] = (*rows[6][:4], None, *rows[6][5:])
    rows.append((9, *rows[0][1:]))
    landing = os.path.join(tempfile.mkdtemp(prefix="profiles-"), "landing")
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(landing)
    return landing


@pytest.mark.parametrize(
    ("outputs", "unused"),
    [(("rejects",), "heartDisease"), (("sessions",), "error_reason"), (("rejects", "sessions"), "bmi")],
)
def test_profiles_of_odd_lines(spark, small, monkeypatch, outputs, unused):
    seen = []
    make_sink = profiles.profile_sink

    def watched(*args):
        write = make_sink(*args)
        return lambda batch, batch_id: (seen.append(batch), write(batch, batch_id))[1]

    monkeypatch.setattr(profiles, "profile_sink", watched)
    landing = _landed(spark)
    root = os.path.join(os.path.dirname(landing), "out")
    jobs.stream_line_profiles(spark, landing, table(spark, small, "upload_files").limit(0), table(spark, small, "codebook"), root, outputs)
    assert len(seen) == 1
    assert unused not in seen[0].columns
    if "rejects" in outputs:
        found = {(r.site_id, r.hour, r.reason): r.lines for r in profiles.rejects_by_hour(spark, root).collect()}
        hour = NOON + timedelta(hours=1)
        assert found == {(7, hour, "field_count"): 2, (7, hour, "bad_number"): 1}
    if "sessions" in outputs:
        # A line without any text is no reject: it counts as a row without answers.
        found = [tuple(r) for r in profiles.collection_sessions(spark, root).collect()]
        assert found == [(7, NOON + timedelta(minutes=1), NOON + timedelta(minutes=8), 4, 1)]
