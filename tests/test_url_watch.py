"""Lookalike hosts, bursts, daily summaries and calibrated scores, on checks and scores made up for the tests."""

import collections
import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from sieve.operators import calibration as CB
from sieve.operators import lookalikes as LK
from sieve.plans import urlscreen
from sieve.streaming import bursts as BU
from sieve.streaming.screen import CHECK_SCHEMA

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def edits(word, letters):
    """Every word one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def test_lookalikes_equal_brute_force(spark):
    words = ["".join(w) for n in (1, 2, 3, 4) for w in itertools.product("ab가", repeat=n)]
    known, checked = words[::3], [*words, "", None, "1.1", "aab.1"]
    got = LK.lookalike_hosts(spark.createDataFrame([(w, i) for i, w in enumerate(checked)], "host string, n bigint"),
                             spark.createDataFrame([(w,) for w in [*known, *known, None, "1.2", "1a"]], "host string"))
    want = {(w, k) for w in words if w not in known for k in edits(w, "ab가") if k in known}
    rows = got.collect()
    assert len(rows) == len(want) and {(r.host, r.benign_host) for r in rows} == want
    assert {(r.host, checked[r.n]) for r in rows} == {(h, h) for h, _ in want}


def test_lookalike_plan_has_no_nested_loop(spark, small_dir):
    plan = urlscreen.lookalike_hosts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def plain_bursts(rows):
    """Runs of checks per host without a pause over 30 minutes."""
    by_host, found = collections.defaultdict(list), set()
    for _, at, _, url in {r[0]: r for r in rows}.values():
        if "//" in url and "[" not in url:
            by_host[url.split("/")[2]].append((at, url))
    for host, checks in by_host.items():
        run = []
        for at, url in [*sorted(checks), (START + dt.timedelta(days=999), "")]:
            if run and at - run[-1][0] > dt.timedelta(minutes=30):
                found.add((host, run[0][0], run[-1][0], len(run), len({u for _, u in run})))
                run = []
            run.append((at, url))
    return found


@pytest.fixture(scope="module")
def check_rows():
    minutes = [0, 30, 60, 91, 100, 1430, 1445, 1475, 2000, 2031, 2900, 2915]
    rows = [(10 * i + h, START + dt.timedelta(minutes=m, seconds=h), START + dt.timedelta(minutes=m + 1), f"http://h{h}.example/{i % 3}")
            for i, m in enumerate(minutes) for h in range(3)]
    return rows + [(900, START, START, "no host"), (901, START, START, "http://[x/")]


def test_stream_of_bursts_equals_batch_after_restarts_and_late_checks(spark, check_rows, tmp_path):
    landing, state, progress = (str(tmp_path / n) for n in ("landing", "state", "progress"))
    # The check that joins the first two bursts of a host comes last, some come twice.
    order = [r for r in check_rows if r[0] % 4] + check_rows[:5] + [r for r in check_rows if r[0] % 4 == 0]
    for i in range(3):
        rows = order[i::3] if i < 2 else order[2::3] + order[:7]
        spark.createDataFrame(rows, CHECK_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
        BU.start_burst_watch(spark, os.path.join(landing, "*"), state, progress).awaitTermination()
    got = [(r.host, r.started_at.replace(tzinfo=dt.timezone.utc), r.ended_at.replace(tzinfo=dt.timezone.utc), r.n_checks, r.n_urls)
           for r in BU.read_bursts(spark, state).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_bursts(check_rows)
    late = BU.read_bursts(spark, state, since="2024-03-03").collect()
    assert {r.host for r in late} == {"h0.example", "h1.example", "h2.example"} and len(late) == 3


def test_batch_of_a_burst_watch_can_be_repeated(spark, check_rows):
    hosted = BU.hosted_checks(spark.createDataFrame(check_rows * 2, CHECK_SCHEMA))
    assert {r.n_checks for r in BU.chain(BU.slots(hosted)).collect()} <= {1, 2, 3, 4, 5}
    assert BU.chain(BU.slots(hosted)).agg(F.sum("n_checks")).first()[0] == 36


def test_calibration_keeps_order_and_lowers_the_error(spark):
    # Made-up scores that overstate: of the rows scored p, a share of p squared is positive.
    rows = [(f"u{i}-{s}", int(i < 100 * (s / 50) ** 2), s / 50) for s in range(51) for i in range(100)]
    scored = spark.createDataFrame(rows, "url string, label int, probability double")
    curve = CB.fit_calibration(scored).setFeaturesCol("probability")
    got = sorted(tuple(r) for r in curve.transform(scored).select("probability", "calibrated").distinct().collect())
    assert len(got) == 51 and [c for _, c in got] == sorted(c for _, c in got)
    assert all(abs(c - p * p) < 0.02 for p, c in got)
