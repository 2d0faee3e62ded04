"""Overdue stages: any order, batches and restarts give the answer of a plain search, and alerts come and go in time."""

import random
from datetime import datetime, timedelta

from custodia.streaming.jobs import file_stream, run_available
from custodia.streaming.overdue import overdue_stages, overdue_stream

SCHEMA = "event_id long, run_id long, stage string, status string, event_time timestamp"
LIMITS = {"load": 600, "check": 60}
START = datetime(2026, 3, 1)


def event(i, run, stage, status, second):
    return (i, run, stage, status, START + timedelta(seconds=second))


def plain(events):
    out = set()
    for run, stage in {e[1:3] for e in events if e[2] in LIMITS}:
        own = [e for e in events if e[1:3] == (run, stage)]
        starts = sorted({e[4] for e in own if e[3] == "running"})
        for start, following in zip(starts, [*starts[1:], None]):
            ends = [e[4] for e in own if e[3] != "running" and e[4] > start and (following is None or e[4] <= following)]
            deadline = start + timedelta(seconds=LIMITS[stage])
            if not ends or min(ends) > deadline:
                out.add((run, stage, start, deadline, min(ends, default=None)))
    return out


def deliver(spark, root, events):
    """One more batch, each time with a restarted query."""
    spark.createDataFrame(events, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/source")
    run_available(overdue_stream(file_stream(spark, f"{root}/source", SCHEMA), f"{root}/alerts", LIMITS, f"{root}/checkpoint"))


def standing(spark, root, at_end=False):
    return {tuple(r) for r in overdue_stages(spark, f"{root}/alerts", at_end).collect()}


def test_any_order(spark, scratch_dir):
    rng = random.Random(3)
    events = [event(i, rng.randrange(6), rng.choice(["load", "check", "other"]), rng.choice(["running", "running", "success", "failed"]), 60 * rng.randrange(60))
              for i in range(150)]
    events += events[:20]
    rng.shuffle(events)
    assert standing(spark, scratch_dir) == set()
    for i in range(0, len(events), 50):
        deliver(spark, scratch_dir, events[i:i + 50])
        seen = max(e[4] for e in events[:i + 50])
        expected = plain(events[:i + 50])
        assert standing(spark, scratch_dir) == {a for a in expected if a[3] < seen}
        assert standing(spark, scratch_dir, at_end=True) == expected


def test_alerts_come_in_time_and_are_withdrawn(spark, scratch_dir):
    alerts = lambda: {a[0] for a in standing(spark, scratch_dir)}
    deliver(spark, scratch_dir, [event(1, 1, "load", "running", 0), event(2, 2, "load", "running", 0)])
    assert alerts() == set()
    # At the deadline an end would still be in time.
    deliver(spark, scratch_dir, [event(3, 3, "check", "running", 600)])
    assert alerts() == set()
    deliver(spark, scratch_dir, [event(4, 9, "other", "running", 700), event(5, 4, "check", "running", 601)])
    assert alerts() == {1, 2, 3, 4}
    deliver(spark, scratch_dir, [event(6, 2, "load", "success", 600), event(7, 1, "load", "success", 601)])
    assert alerts() == {1, 3, 4}
