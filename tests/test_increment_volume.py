"""Shuffle volume tests for the scheduled incremental run."""

from __future__ import annotations

from tests.support.compare import rows
from tests.support.plans import NO_AUTO_OPTIMIZATION_CONF, configured
from tests.support.raw_data import parse_ts
from tests.support.wide_events import URL_BYTES, make_wide_events
from tests.support.work import observed
from tillworks.operators import joins
from tillworks.plans.increment import RUN_LOG_TABLE, IncrementalRun


def test_change_detection_does_not_shuffle_new_events(spark, raw, store, monkeypatch):
    first_day = parse_ts("2025-03-02")
    second_day = parse_ts("2025-03-03")
    run = IncrementalRun(spark, raw.dir, store)
    raw.add(
        "raw_sessions", *({"id": f"s{n}", "customer_id": f"c{n}"} for n in range(50))
    )
    raw.add("raw_web_events", *make_wide_events(range(10), first_day))
    run.call()

    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", 0)
    raw.add("raw_web_events", *make_wide_events(range(7, 1000), second_day))
    with configured(spark, NO_AUTO_OPTIMIZATION_CONF), observed(spark) as job_metrics:
        run.call(lookback_days=7)
    assert rows(store.read(RUN_LOG_TABLE))[-1] == (
        2,
        7,
        first_day,
        990,
        3,
        0,
        1000,
        0,
        "pass",
    )
    assert sum(job_metrics.shuffled_bytes) < 2.5 * 1000 * URL_BYTES
