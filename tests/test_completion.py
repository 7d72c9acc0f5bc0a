"""Upload completion over two streams: either side first, restarts, and lines far from their upload."""

from __future__ import annotations

import datetime as dt

from cardiolens.session import work_path
from cardiolens.streaming.completion import stream_upload_completion
from cardiolens.streaming.lines import LINE_SCHEMA
from test_lines import MANIFEST_SCHEMA

T0 = dt.datetime(2026, 3, 1)
day = lambda n: T0 + dt.timedelta(days=n)


def test_either_side_first_and_restarts(spark):
    root = work_path(spark, "completion-test")
    line = lambda batch, number, received: (0, batch, 1, number, None, received, "x")
    file = lambda batch, uploaded, header, declared: (batch, 1, "f", uploaded, header, False, declared)
    deliveries = [
        ([line(1, 1, day(0)), line(1, 2, day(0)), line(4, 1, day(0))], [file(2, day(0), False, 1), file(3, day(0), False, None)]),
        ([line(2, 1, day(2)), line(3, 5, day(2)), line(1, 2, day(2))], [file(1, day(1), True, 2)]),
        ([line(1, 3, day(3)), line(1, 3, day(4))], [file(5, day(3), False, 1)]),
        ([line(2, 1, day(50)), line(5, 1, day(50)), line(4, 1, day(50))], [file(6, day(50), False, 0)]),
        ([line(6, 1, day(90)), line(2, 9, day(90))], [file(7, day(90), False, 1)]),
    ]
    for lines, files in deliveries:
        spark.createDataFrame(lines, LINE_SCHEMA).write.mode("append").parquet(f"{root}/lines")
        spark.createDataFrame(files, MANIFEST_SCHEMA).write.mode("append").parquet(f"{root}/uploads")
        for _ in range(2):  # a run that finds nothing new changes nothing
            found = stream_upload_completion(spark, f"{root}/lines", f"{root}/uploads", f"{root}/out", 1000)
    assert {r["batch_id"]: (r["landed_lines"], r["complete_at"], r["status"]) for r in found.collect()} == {
        1: (2, day(3), "complete"),
        2: (1, day(2), "complete"),
        3: (1, None, "undeclared"),
        4: (1, None, "unlisted"),
        5: (0, None, "missing"),
        6: (0, None, "missing"),
        7: (0, None, "missing"),
    }
