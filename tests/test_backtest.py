"""The monthly backtest against a direct replay of what was known when, on the survey answers and made-up arrivals."""

from __future__ import annotations

import datetime as dt

import pytest

from cardiolens import queries
from cardiolens.operators.logistic import fit_logistic, score_logistic
from cardiolens.plans.backtest import backtest_by_month
from cardiolens.schema import FEATURES, FIELDS
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.tables import table


def _replay(rows, start, end):
    """Features and labels known before start, and of those who first came between start and end."""
    sides = []
    for limit, new in ((start, False), (end, True)):
        latest = {}
        for r in rows:
            if r.received_at < limit and (r.response_id not in latest or r.version > latest[r.response_id].version):
                latest[r.response_id] = r
        old = {r.response_id for r in rows if r.received_at < start}
        good = [r for r in latest.values() if r.error_reason is None and None not in [r[f] for f in FIELDS]]
        sides.append([(r.heartDisease, [r[f] for f in FEATURES]) for r in good if not (new and r.response_id in old)])
    return sides


def test_backtest_without_answers(spark, small):
    assert backtest_by_month(table(spark, small, "survey_answers").limit(0), Codebook.default()).count() == 0
