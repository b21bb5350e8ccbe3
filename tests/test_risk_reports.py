"""Reports that guide decisions, checked against plain Python on the small tables."""

import collections
import dataclasses
import datetime as dt
import os
import re
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sieve.operators import model as ML
from sieve.plans import intake, urlscreen
from sieve.session import load


#: The served preset with few trees.
QUICK = dataclasses.replace(ML.SERVED, trees=8)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _bare(url):
    return re.sub("/+$", "", re.sub("^https?://", "", url.strip()))


def test_blocklist_coverage(spark, folder):
    listed = {r.url for r in load(spark, folder, "blocklist").collect()} - {None}
    asked = collections.Counter({r.check_id: r.url for r in urlscreen.checks(spark, folder).collect()}.values())
    near = collections.Counter()
    for url, n in asked.items():
        if url is not None and url not in listed and _bare(url):
            near[_bare(url)] += n
    got = {r.url: (r.n_exact, r.n_near) for r in urlscreen.blocklist_coverage(spark, folder).collect()}
    assert got == {u: (asked[u], near[_bare(u)]) for u in listed}


def _host(url):
    try:
        return urlparse(url or "").hostname
    except ValueError:
        return None


def test_host_reputation(spark, folder):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in urlscreen.merged_corpus(spark, folder).collect():
        want[_host(r.url)][1 if r.label == 1 else 0] += 1
    for url in {r.url for r in load(spark, folder, "blocklist").collect()}:
        want[_host(url)][2] += 1
    for r in urlscreen.checks(spark, folder).collect():
        want[_host(r.url)][3] += 1
    rows = urlscreen.host_reputation(spark, folder).collect()
    assert {r.host: [r.n_benign, r.n_phishing, r.n_listed, r.n_checks] for r in rows} == {h: n for h, n in want.items() if h}
    known = {r.host: r.soa_default_ttl for r in urlscreen.host_features(spark, folder).collect()}
    assert all(known.get(r.host, r.soa_default_ttl) == r.soa_default_ttl for r in rows)


def test_people_singled_out(spark, folder):
    people = {(r.source_path, r.container, r.row): (r.gender, r.birth_year, r.region)
              for r in intake.prepare_people(spark, folder).collect()}
    sizes = collections.Counter(collections.Counter(people.values()).values())
    got = {r.group_size: (r.n_groups, r.n_people) for r in intake.reidentification_risk(spark, folder).collect()}
    assert got == {size: (n, size * n) for size, n in sizes.items()}


def test_breakdown_by_file_sums_to_the_whole(spark, folder):
    sums = collections.Counter()
    for r in intake.pii_breakdown_by_file(spark, folder).collect():
        sums[(r.stat, r.label)] += r.n
    whole = {(r.stat, r.label): r.n for r in intake.pii_breakdown(spark, folder).collect()}
    assert whole and all(sums[k] == n for k, n in whole.items())


def test_counts_in_label_order(spark, folder):
    rows = intake.sort_counts(spark, folder).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.x, r.category) for r in rows] == sorted((r.x, r.category) for r in rows)
    assert sum(r.value for r in rows) == load(spark, folder, "person_rows").count()


def test_masks_leave_what_they_report(spark, folder):
    """Residual findings are masked findings; complete resident numbers never survive."""
    masked = {(r.id, r.pii_type) for r in intake.mask_findings(spark, folder).collect()}
    left = intake.residual_pii_after_masking(spark, folder).collect()
    assert {(r.id, r.pii_type) for r in left} <= masked
    assert not [r for r in left if re.fullmatch(r"\d{6}-?\d{7}", r.masked_text)]


def test_export_holds_the_masked_people(spark, folder):
    exported = intake.masked_export_people(spark, folder)
    people = intake.pivot_people(spark, folder).select(*[F.col(c).cast("string") for c in exported.columns])
    assert collections.Counter(exported.collect()) == collections.Counter(people.collect())


def test_filters_compute_nothing_twice(spark, small_dir):
    for job in (intake.demographic_report, intake.count_all, intake.filter_people_lenient):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if re.match(r"[\s:+-]*Filter ", line)]
        assert not [f for f in filters if "regexp_extract" in f], job.__name__


@pytest.mark.parametrize("preset", [ML.SERVED, ML.WHOIS_DNS, ML.DNS_WEIGHTED, ML.NOTEBOOK], ids=lambda p: p.name)
def test_every_preset_learns(spark, data_root, preset):
    """With a tenth of its trees a preset already tells the classes of held-out URLs apart."""
    small = dataclasses.replace(preset, trees=preset.trees // 10)
    report = ML.classification_report(urlscreen._holdout(spark, os.path.join(data_root, "sf0.01"), small))
    rows = {r.label: r for r in report.collect()}
    assert rows["1"].recall > 0.9
    assert preset.positive_weight or rows["accuracy"].f1 > 0.9


def test_weekly_runs_share_one_list(spark, folder):
    store = urlscreen.blocklist_store(spark, folder)
    rows = urlscreen.weekly_runs(spark, folder, store, QUICK).collect()
    checks = urlscreen.checks(spark, folder).withColumn("day", F.date_format("received_at", "yyyy-MM-dd").cast("date")).collect()
    entries = {r.url: r.added_week for r in rows}
    given = {r.url for r in load(spark, folder, "blocklist").collect()} - {None}
    assert len(entries) == len(rows) and given == {u for u, week in entries.items() if week is None}
    assert any(entries.values())
    for r in rows:
        weeks = [c.day - dt.timedelta(c.day.weekday()) for c in checks if c.url == r.url]
        assert r.added_week is None or r.added_week == min(weeks)
        assert r.n_answered == sum(r.added_week is None or week > r.added_week for week in weeks)


def test_presets_are_compared_on_the_same_urls(spark):
    # Made-up scores; "b" could not score u4.
    scores = [("a", "u1", 1, 0.9), ("a", "u2", 0, 0.6), ("a", "u3", 1, 0.5), ("a", "u4", 1, 0.9), ("b", "u1", 1, 0.1), ("b", "u2", 0, 0.2),
              ("b", "u3", 1, 0.3), ("b", "u4", 1, None)]
    got = ML.compare(spark.createDataFrame(scores, "preset string, url string, label int, probability double"), ["a", "b"]).collect()
    assert [tuple(r)[:3] for r in got] == [("a", 3, 2), ("b", 3, 2)]
    assert [round(v, 4) for v in tuple(got[0])[3:]] == [0.3333, 0.5, 0.5, 0.5]
    assert [round(v, 4) for v in tuple(got[1])[3:]] == [0.3333, 0.0, 0.0, 0.0]
