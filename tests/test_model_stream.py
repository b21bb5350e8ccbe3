"""The URL model, screening, the day-by-day replay and the screening stream."""

import dataclasses
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from sieve.functions import url as U
from sieve.operators import model as ML
from sieve.operators import screening as S
from sieve.operators import urls as UR
from sieve.plans import urlscreen
from sieve.streaming import screen as ST

SMALL = dataclasses.replace(ML.SERVED, trees=8, scaled=True)
RAW = dataclasses.replace(ML.NOTEBOOK, trees=8)


def _labelled(spark):
    # Made-up, separable URLs: phishing ones are long, numeric and carry an '@'.
    rows = [(f"https://shop{i}.example/item/{i % 7}", 0) for i in range(300)]
    rows += [(f"http://login-{i}@198.51.100.{i % 250}/verify/account/{i}1234567/update?id={i}", 1)
             for i in range(300)]
    rows += [("http://[broken.example/x", 1)]
    return spark.createDataFrame(rows, "url string, label int")


@pytest.fixture(scope="module")
def model(spark):
    """A small model on raw features of the URL as written, so serving sees what training saw."""
    return ML.fit(spark, _labelled(spark), RAW, normalize=False)


@pytest.fixture(scope="module")
def served(spark):
    return ML.fit(spark, _labelled(spark), SMALL, normalize=True)


def test_model_separates_and_reloads(spark, served):
    model = served
    # Scored in training form; serving reads the URL as written, which shifts the features on purpose.
    scored = ML.score(model, _labelled(spark), normalize=True)
    rows = scored.collect()
    # Without its scheme the bracket is part of the path, so every row parses in training form.
    assert all(r.probability is not None for r in rows)
    assert sum(r.prediction == r.label for r in rows) / len(rows) > 0.95
    serving = ML.score(model, _labelled(spark)).where(F.col("probability").isNull()).collect()
    assert [r.url for r in serving] == ["http://[broken.example/x"]
    path = ML.save(spark, model, "test")
    again = ML.score(ML.load(path), _labelled(spark), normalize=True).collect()
    assert [r.probability for r in again] == [r.probability for r in rows]
    imp = ML.importances(spark, model, SMALL).collect()
    assert len(imp) == 7 and abs(sum(r.importance for r in imp) - 1) < 1e-6


def test_many_training_rows_are_read_by_many_tasks(spark):
    rows = spark.range(50_000).select(F.pmod(F.xxhash64("id"), F.lit(900)).alias("x"), F.col("id").alias("label"))
    many, few = (ML.boosting_rows(spark, rows.limit(n), ["x", "label"]) for n in (50_000, 500))
    assert many.rdd.getNumPartitions() > 2 and few.rdd.getNumPartitions() == 1
    assert many.count() == 50_000 and many.exceptAll(rows).count() == 0


def test_report_matches_brute_force(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {r.label: r for r in ML.classification_report(df).collect()}
    tp, fp, fn, tn = 2, 1, 1, 2
    p1, r1 = tp / (tp + fp), tp / (tp + fn)
    assert abs(got["1"].precision - p1) < 1e-12 and abs(got["1"].recall - r1) < 1e-12
    assert abs(got["accuracy"].f1 - 4 / 6) < 1e-12 and got["macro avg"].support == 6


def _checks(spark, rows):
    return spark.createDataFrame(rows, ST.CHECK_SCHEMA)


def test_screen_and_grow(spark, model):
    folder = tempfile.mkdtemp(prefix="sieve-bl-")
    base = os.path.join(folder, "base")
    spark.createDataFrame([("https://shop1.example/item/1", None)], "url string, listed_at timestamp") \
        .write.parquet(base)
    store = S.BlocklistStore(spark, [base], os.path.join(folder, "adds"))
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    checks = _checks(spark, [(1, t, t, "https://shop1.example/item/1"), (2, t, t, "http://login-9@198.51.100.9/verify/account/91234567/update?id=9"),
                             (3, t, t, "http://[bad"), (4, t, t, "https://shop2.example/item/2")])
    out = {r.check_id: (r.verdict, r.source) for r in S.screen(checks, store.read(), model).collect()}
    assert out == {1: ("malicious", "blocklist"), 2: ("malicious", "model"), 3: ("invalid", None),
                   4: ("benign", "model")}
    kept = S.screen(checks, store.read(), model, keep=("received_at",))
    assert {(r.check_id, r.received_at) for r in kept.collect()} == {(r.check_id, r.received_at) for r in checks.collect()}
    store.append(S.new_positives(S.screen(checks, store.read(), model), store.read()), part="a")
    assert S.new_positives(S.screen(checks, store.read(), model), store.read()).count() == 0


def test_a_long_list_is_not_sorted_for_a_few_checks(spark):
    urls = spark.range(5000).selectExpr("concat('http://u', id % 4000, '.example/') AS url", "current_timestamp() AS listed_at")
    checks = spark.createDataFrame([("http://u7.example/",), ("http://u7.example/",), ("http://u3999.example/",), ("http://x/",), (None,)],
                                   "url string")
    entries = UR.entries_asked_for(urls, checks)
    assert sorted(r.url for r in entries.collect()) == ["http://u3999.example/", "http://u7.example/", "http://u7.example/"]
    plan = entries._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_new_positives_do_not_read_the_list_again(spark):
    rows = [("http://a/", "malicious", "model"), ("http://a/", "malicious", "model"), ("http://b/", "malicious", "blocklist"),
            ("http://c/", "benign", "model"), ("http://[", "invalid", None)]
    screened = spark.createDataFrame(rows, "url string, verdict string, source string")
    assert [r.url for r in S.new_positives(screened).collect()] == ["http://a/"]


def test_stream_restart_keeps_every_check_once(spark, model):
    folder = tempfile.mkdtemp(prefix="sieve-stream-")
    landing, out, ckpt = (os.path.join(folder, n) for n in ("landing", "out", "ckpt"))
    store = S.BlocklistStore(spark, [], os.path.join(folder, "adds"))
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    bad = "http://u@198.51.100.7/verify/account/71234567/update?id=7"
    batches = [
        [(1, t0, t0, bad), (2, t0, t0, "https://shop3.example/item/3"), (2, t0, t0, "https://shop3.example/item/3")],
        [(3, t0, t0 + dt.timedelta(hours=1), bad), (4, t0, t0 + dt.timedelta(hours=1), "http://[x")],
        [(5, t0, t0 + dt.timedelta(hours=2), bad), (3, t0, t0 + dt.timedelta(hours=1), bad)],
    ]
    for i, rows in enumerate(batches[:2]):
        _checks(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    ST.start_url_screen(spark, os.path.join(landing, "*"), store, model, out, ckpt).awaitTermination()
    _checks(spark, batches[2]).coalesce(1).write.parquet(os.path.join(landing, "f2"))
    ST.start_url_screen(spark, os.path.join(landing, "*"), store, model, out, ckpt).awaitTermination()
    got = ST.read_verdicts(spark, out).collect()
    ids = sorted(r.check_id for r in got)
    assert ids == [1, 2, 3, 4, 5]
    by = {r.check_id: (r.verdict, r.source) for r in got}
    assert by[1] == ("malicious", "model") and by[5] == ("malicious", "blocklist")
    assert by[4] == ("invalid", None) and by[2][0] == "benign"


def test_batch_reads_only_its_own_arrival_days(spark, model, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    store, t0 = S.BlocklistStore(spark, [], str(tmp_path / "adds")), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    days = [t0, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=2)]
    for i, day in enumerate(days):
        # The check of the first day is delivered again on every later one.
        rows = [(i + 1, day, day, f"https://shop{i}.example/item/3"), (1, t0, t0, "https://shop0.example/item/3")]
        _checks(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    ST.start_url_screen(spark, os.path.join(landing, "*"), store, model, out, str(tmp_path / "progress")).awaitTermination()
    assert sorted(r.check_id for r in ST.read_verdicts(spark, out).collect()) == [1, 2, 3]
    own = ST.read_verdicts(spark, out, [days[1].date()])
    assert [r.check_id for r in own.collect()] == [2]
    assert re.search(r"PartitionFilters: \[[^]]*arrived", own._jdf.queryExecution().executedPlan().toString())


def test_merged_additions_read_the_same(spark, tmp_path):
    store = S.BlocklistStore(spark, [], str(tmp_path / "additions"))
    for i in range(7):
        urls = spark.createDataFrame([(f"http://u{i}.example/",), (f"http://u{i % 2}.example/",)], "url string")
        store.append(urls, part=f"{i:02d}", writer="stream")
        if i in (2, 4):
            store.merge(f"{i:02d}", writer="stream")
    store.append(spark.createDataFrame([("http://other.example/",)], "url string"), part="00")

    def listed(before=None):
        return {r.url for r in store.read(before=before, writer="stream").select("url").collect()}

    assert len(listed()) == 8
    for i in range(8):
        assert listed(f"{i:02d}") == {f"http://u{j}.example/" for j in range(i)} | {"http://other.example/"} | (
            {"http://u0.example/"} if i else set())


def test_additions_outlast_later_runs(spark, small_dir, tmp_path):
    """No writer replaces what another one, or an earlier run, has added."""
    store = S.BlocklistStore(spark, [f"{small_dir}/blocklist.parquet"], str(tmp_path / "additions"))
    listed = store.read().count()
    for url, part in (("http://one.example/", "r1"), ("http://two.example/", "r2")):
        store.append(spark.createDataFrame([(url,)], "url string"), part=part)
    store.append(spark.createDataFrame([], "url string"), part="r3")
    assert store.read().count() == listed + 2
    assert store.read(before="000000000000", writer="stream").count() == listed + 2


def test_every_url_is_scored_by_a_model_that_never_saw_it(spark, small_dir, monkeypatch):
    trained = []
    fit = ML.fit
    monkeypatch.setattr(ML, "fit", lambda spark, rows, *a, **k: trained.append({r.url for r in rows.collect()}) or fit(spark, rows, *a, **k))
    scores = urlscreen.cross_scores(spark, small_dir, SMALL).collect()
    valid = {r.url for r in urlscreen.url_features_scaled(spark, small_dir).collect() if r.url and r.url_length is not None}
    assert len(scores) == len(valid) and {r.url for r in scores} == valid
    everything = set.union(*trained)
    assert len(trained) == 3 and all(2 * len(t) > len(everything) for t in trained) and not set.intersection(*trained)


def test_shared_features_get_the_same_scores(spark, served):
    rows = _labelled(spark).union(_labelled(spark)).union(spark.createDataFrame([(None, 0), ("//[x", 1)], "url string, label int"))
    featured = ML.with_features(rows, SMALL, normalize=True)
    want = ML.score(served, rows, normalize=True).where(F.col("probability").isNotNull())
    got = ML.score_features(spark, served, featured, SMALL)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    frames = [ML.training_frame(r, SMALL, normalize=True) for r in (rows, featured)]
    assert frames[0].exceptAll(frames[1]).count() == 0 and frames[1].exceptAll(frames[0]).count() == 0


def test_calibration_is_saved_with_the_model(spark, small_dir):
    model, scores = urlscreen.calibrate(spark, small_dir, SMALL)
    loaded = ML.load(ML.save(spark, model, "calibrated"))
    rows = scores.select("url", F.expr(U.normalize_url_sql("`url`")).alias("model_url"))
    again = {r.url: r.calibrated for r in loaded.transform(rows).select("url", "calibrated").collect()}
    found = scores.collect()
    assert found and {r.url: r.calibrated for r in found} == again
    assert all(0 <= r.calibrated <= 1 and r.part in ("fit", "test") for r in found)
