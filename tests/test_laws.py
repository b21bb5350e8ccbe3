"""Laws of the jobs on the small tables, and the day-by-day replay against a brute-force replay."""

import collections
import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from sieve.operators import model as ML
from sieve.operators import urls as UR
from sieve.plans import intake, urlscreen
from sieve.session import load

SMALL = dataclasses.replace(ML.SERVED, name="served-small", trees=6)


def test_findings_and_drops_cover_sheet_cells(spark, small_dir):
    n_cells = load(spark, small_dir, "sheet_cells").count()
    found = intake.dedupe_findings(spark, small_dir).count()
    assert found + intake.drop_audit(spark, small_dir).count() == n_cells


def test_union_is_the_sum_of_its_parts(spark, small_dir):
    parts = [load(spark, small_dir, "sheet_cells"), intake.pdf_word_cells(spark, small_dir),
             intake.pdf_table_cells(spark, small_dir), intake.assemble_lines(spark, small_dir)]
    assert intake.union_cells(spark, small_dir).count() == sum(p.count() for p in parts)


def test_type_counts_and_reconcile(spark, small_dir):
    counts = intake.pii_type_counts(spark, small_dir).collect()
    assert len(counts) == 8 and sum(r.n for r in counts) == intake.detect_pii(spark, small_dir).count()
    assert intake.reconcile_ids(spark, small_dir).first().ok


def test_scan_manifest_matches_findings(spark, small_dir):
    rows = intake.scan_documents(spark, small_dir).collect()
    assert all(r.error is None for r in rows)
    assert sum(r.pii_rows for r in rows) == intake.detect_pii(spark, small_dir).count()
    files = set()
    for t in ("sheet_cells", "pdf_words", "pdf_grids"):
        files |= {r[0] for r in load(spark, small_dir, t).select("source_path").distinct().collect()}
    assert {r.source_path for r in rows} == files


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = {r.pii_type: r.n for r in intake.detect_pii(spark, small_dir).groupBy("pii_type")
             .agg(F.count_distinct("text").alias("n")).collect()}
    for r in intake.approx_distinct_pii_values(spark, small_dir).collect():
        assert abs(r.approx_distinct - exact[r.pii_type]) <= 0.05 * exact[r.pii_type]


def test_value_counts_and_masked_counts_sum(spark, small_dir):
    n_people = load(spark, small_dir, "person_rows").count()
    assert sum(r.value for r in intake.value_counts(spark, small_dir).collect()) == n_people
    people = intake.pivot_people(spark, small_dir).count()
    assert sum(r.value for r in intake.masked_people_age_sex_counts(spark, small_dir).collect()) == people


def test_lateness_quantiles_are_near_exact_ranks(spark, small_dir):
    checks = UR.distinct_checks(load(spark, small_dir, "url_checks"))
    delays = collections.defaultdict(list)
    for r in checks.select(UR.utc_day(F.col("checked_at")).alias("d"), UR.delay_seconds(checks).alias("s")).collect():
        delays[r.d].append(r.s)
    for r in urlscreen.lateness_quantiles_approx(spark, small_dir).collect():
        xs = sorted(delays[r.day])
        assert r.n_checks == len(xs)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            rank = sum(x <= v for x in xs)
            assert abs(rank - q * len(xs)) <= 0.01 * len(xs) + 1


def test_replay_matches_brute_force(spark, small_dir):
    store = urlscreen.blocklist_store(spark, small_dir)
    got = {r.day: r for r in urlscreen.replay_daily(spark, small_dir, store, SMALL).collect()}
    model = urlscreen.fitted(spark, small_dir, SMALL)
    checks = urlscreen.checks(spark, small_dir).withColumn("day", UR.utc_day(F.col("checked_at")))
    scored = {r.url: r.prediction for r in ML.score(model, checks.select("url").distinct()).collect()}
    base = {r.url for r in load(spark, small_dir, "blocklist").collect()}
    listed, expect = set(base), {}
    by_day = collections.defaultdict(list)
    for r in checks.collect():
        by_day[r.day].append(r.url)
    for day in sorted(by_day):
        urls = by_day[day]
        hits = [u for u in urls if u in listed]
        positives = [u for u in urls if u not in listed and scored[u] == 1]
        added = set(positives)
        expect[day] = (len(urls), len(hits), len(positives), len(added))
        listed |= added
    assert {d: (r.n_checks, r.n_list_hits, r.n_model_positive, r.n_added) for d, r in got.items()} == expect
    assert os.path.isdir(store.additions)


def _py_normalize(s):
    for ch in "​‌‍﻿⁠":
        s = s.replace(ch, "")
    for ch in "‐‑‒–—":
        s = s.replace(ch, "-")
    return " ".join(s.split())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_match_a_sequential_scan(spark, data_root, folder):
    words = load(spark, os.path.join(data_root, folder), "pdf_words")
    pages = collections.defaultdict(list)
    for r in words.collect():
        if r.x0 is not None and r.top is not None:
            pages[(r.source_path, r.page)].append(r)
    expect = set()
    for (path, page), ws in pages.items():
        ws.sort(key=lambda r: (r.top, r.x0))
        lines, anchor = [], None
        for r in ws:
            if anchor is None or abs(r.top - anchor) > 2.5:
                anchor = r.top
                lines.append((anchor, []))
            lines[-1][1].append(r)
        for a, members in lines:
            members.sort(key=lambda r: (r.x0, r.text))
            text = " ".join(t for t in (_py_normalize(m.text) for m in members) if t)
            if text:
                expect.add((path, page, a, text))
    got = {(r.source_path, r.page, r.anchor_top, r.text)
           for r in intake.assemble_lines(spark, os.path.join(data_root, folder)).collect()}
    assert got == expect


def test_mask_uniqueness_matches_brute_force(spark, small_dir):
    from sieve.operators import masking as M
    both = M.mask_findings(intake.findings(spark, small_dir), output_mode="both").collect()
    sources = collections.defaultdict(set)
    for r in both:
        sources[(r.pii_type, r.masked_text)].add(r.text)
    expect = collections.defaultdict(lambda: [0, 0])
    for (t, _), s in sources.items():
        expect[t][0] += 1
        expect[t][1] += len(s) == 1
    got = {r.pii_type: [r.n_masked_values, r.n_single_source] for r in intake.mask_uniqueness(spark, small_dir).collect()}
    assert got == dict(expect)


def test_positive_rate_matches_screening(spark, small_dir):
    model = urlscreen.fitted(spark, small_dir, SMALL)
    checks = urlscreen.checks(spark, small_dir)
    from sieve.operators import screening as S
    screened = S.screen(checks, urlscreen.blocklist(spark, small_dir), model).join(
        checks.select("check_id", "checked_at"), "check_id").collect()
    expect = collections.defaultdict(lambda: [0, 0])
    for r in screened:
        if r.source == "model":
            day = r.checked_at.astimezone(__import__("datetime").timezone.utc).date()
            expect[day][0] += 1
            expect[day][1] += r.verdict == "malicious"
    rate = urlscreen.model_positive_rate_by_day(spark, small_dir, SMALL)
    got = {r.day: [r.n_scored, r.n_positive] for r in rate.collect()}
    assert got == dict(expect)


def test_scan_options_choose_the_extractions(spark, small_dir):
    sheet = load(spark, small_dir, "sheet_cells").count()
    tables = intake.pdf_table_cells(spark, small_dir).count()
    rows = intake.scan_documents(spark, small_dir, pdf_mode="table", aggregate_lines=False).collect()
    assert sum(r.n_cells for r in rows) == sheet + tables
    with_lines = sum(r.pii_rows for r in intake.scan_documents(spark, small_dir).collect())
    without = sum(r.pii_rows for r in intake.scan_documents(spark, small_dir, aggregate_lines=False).collect())
    assert with_lines >= without


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inline_names_match_python_re(spark, data_root, folder):
    import re
    path = os.path.join(data_root, folder)
    pattern = re.compile(r"(성명|이름)\s*[: ]?\s*([가-힣]{2,4})")
    expect = set()
    for r in intake.assemble_lines(spark, path).collect():
        m = pattern.search(r.text)
        if m:
            expect.add((r.source_path, r.page, r.line_id, m.group(2)))
    got = {(r.source_path, r.page, r.line_id, r.name) for r in intake.inline_names(spark, path).collect()}
    assert got == expect


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_host_features_match_urllib(spark, data_root, folder):
    import datetime as dt
    from urllib.parse import urlparse
    path = os.path.join(data_root, folder)
    hosts = set()
    for r in load(spark, path, "url_checks").collect():
        try:
            h = urlparse(r.url).hostname
        except ValueError:
            continue
        if h:
            hosts.add(h)
    snap = {r.host: r for r in load(spark, path, "host_snapshot").collect()}
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    expect = {}
    for h in hosts:
        s = snap.get(h)
        dates = s.creation_dates if s is not None else None
        days = (as_of - dates[0].astimezone(dt.timezone.utc)).days if dates else -1
        ttl = s.soa_ttl if s is not None and s.soa_ttl is not None else -1
        expect[h] = (days, ttl)
    got = {r.host: (r.domain_created_days, r.soa_default_ttl) for r in urlscreen.host_features(spark, path).collect()}
    assert got == expect


def test_split_is_the_same_at_every_scale(spark, data_root):
    small = {r.url: r.split for r in urlscreen.train_test_split(spark, os.path.join(data_root, "sf0.001")).collect()}
    larger = {r.url: r.split for r in urlscreen.train_test_split(spark, os.path.join(data_root, "sf0.01")).collect()}
    common = set(small) & set(larger)
    assert common and all(small[u] == larger[u] for u in common)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_balanced_classes_law(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    merged = collections.Counter(r.label for r in urlscreen.merge_url_corpus(spark, path).collect())
    got = collections.Counter(r.label for r in urlscreen.balance_classes(spark, path).collect())
    assert got[1] == merged[1] and got[0] == min(merged[0], merged[1])
