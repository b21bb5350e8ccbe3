"""Reports checked against plain-Python versions computed from collected rows of the small tables."""

import collections
import json
import os
import unicodedata
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sieve.functions import mask as K
from sieve.operators import masking as M
from sieve.operators import reports as R
from sieve.plans import intake, replies, urlscreen
from sieve.session import load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_exposure_by_file(spark, folder):
    expect = collections.defaultdict(list)
    for r in intake.detect_pii(spark, folder).collect():
        expect[(r.source_path, r.pii_type)].append(r.text)
    got = {(r.source_path, r.pii_type): (r.n_findings, r.n_values)
           for r in intake.pii_exposure_by_file(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in expect.items()}


def test_top_family_names(spark, folder):
    counts = collections.Counter()
    for r in intake.dedupe_findings(spark, folder).collect():
        if r.pii_type == "name" and r.text:
            counts[(r.source_path, r.text[0])] += 1
    per_file = collections.defaultdict(list)
    for (path, label), n in counts.items():
        per_file[path].append((-n, label))
    expect = {}
    for path, items in per_file.items():
        for rank, (neg, label) in enumerate(sorted(items)[:10], start=1):
            expect[(path, label)] = (-neg, rank)
    got = {(r.source_path, r.label): (r.n, r.rank) for r in intake.top_k_counts(spark, folder).collect()}
    assert got == expect


def test_column_profile(spark, folder):
    cells = load(spark, folder, "sheet_cells").collect()
    locations = collections.defaultdict(set)
    for c in cells:
        locations[(c.source_path, c.container, c.header)].add((c.row, c.col))
    types = collections.defaultdict(collections.Counter)
    for f in intake.dedupe_findings(spark, folder).collect():
        types[(f.source_path, f.container, f.header)][f.pii_type] += 1
    got = {(r.source_path, r.container, r.header): r for r in intake.column_pii_profile(spark, folder).collect()}
    assert set(got) == set(locations)
    for key, locs in locations.items():
        counter = types.get(key, collections.Counter())
        n = sum(counter.values())
        main = min(counter, key=lambda t: (-counter[t], t)) if counter else None
        r = got[key]
        assert (r.n_cells, r.n_findings, r.main_type) == (len(locs), n, main)
        assert abs(r.share - n / len(locs)) < 1e-12


def test_duplicate_locations(spark, folder):
    cells = load(spark, folder, "sheet_cells")
    typed = collections.defaultdict(list)
    from sieve.operators import findings as FD
    for r in FD.typed_findings(cells, inline=False).collect():
        typed[(r.source_path, r.container, r.row, r.col)].append((r.pii_type, r.text))
    expect = {k: (len(v), sorted(t for t, _ in v), sorted(x for _, x in v)) for k, v in typed.items() if len(v) > 1}
    got = {(r.source_path, r.container, r.row, r.col): (r.n, list(r.types), list(r.texts))
           for r in intake.duplicate_locations(spark, folder).collect()}
    assert got == expect


def _host(url):
    try:
        return urlparse(url).hostname or ""
    except ValueError:
        return None


def test_top_checked_hosts(spark, folder):
    seen = {}
    for r in load(spark, folder, "url_checks").collect():
        seen[r.check_id] = r.url
    counts = collections.defaultdict(list)
    for url in seen.values():
        h = _host(url)
        if h:
            counts[h].append(url)
    ranked = sorted(counts.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    expect = [(h, len(v), len(set(v)), i) for i, (h, v) in enumerate(ranked, start=1)]
    got = sorted((r.host, r.n_checks, r.n_urls, r.rank) for r in urlscreen.top_checked_hosts(spark, folder).collect())
    assert got == sorted(expect)


def _payload(text):
    start = text.find("```")
    end = text.find("```", start + 3) if start >= 0 else -1
    if start >= 0 and end >= 0:
        cand = text[start + 3:end]
        if cand.startswith("json"):
            cand = cand[4:]
        cand = cand.strip()
    else:
        i, j = text.find("{"), text.rfind("}")
        cand = text[i:j + 1] if 0 <= i < j else ""
    try:
        obj = json.loads(cand)
    except ValueError:
        return None, None
    return (cand, obj) if isinstance(obj, dict) else (None, None)


def test_payloads_and_points(spark, folder):
    replies_rows = load(spark, folder, "model_replies").collect()
    expect, points = {}, set()
    for r in replies_rows:
        cand, obj = _payload(r.text)
        ok = obj is not None and ("chart_data" in obj or "analysis_text" in obj)
        expect[r.reply_id] = (cand, cand is not None, ok)
        if ok and isinstance(obj.get("chart_data"), list):
            for pos, p in enumerate(obj["chart_data"], start=1):
                x = p.get("x")
                cat = p.get("category")
                v = p.get("value")
                points.add((r.reply_id, pos, None if x is None else str(x),
                            None if cat is None else str(cat), None if v is None else float(v)))
    got = {r.reply_id: (r.payload, r.valid, r.chart_ok) for r in replies.extract_json_payloads(spark, folder).collect()}
    assert got == expect
    got_points = {(r.reply_id, r.pos, r.x, r.category, r.value)
                  for r in replies.reply_chart_points(spark, folder).collect()}
    assert got_points == points


def _norm(s):
    for ch in "​‌‍﻿⁠":
        s = s.replace(ch, "")
    for ch in "‐‑‒–—":
        s = s.replace(ch, "-")
    return " ".join(s.split())


def test_apply_masks_and_report(spark, folder):
    cells = {}
    for c in load(spark, folder, "sheet_cells").collect():
        cells[(c.source_path, c.container, c.row, c.col)] = c.text
    masked = M.mask_findings(intake.sheet_findings(spark, folder), output_mode="both").collect()
    by_loc = {}
    for f in sorted(masked, key=lambda f: f.pii_type):
        by_loc.setdefault((f.source_path, f.container, f.row, f.col), f)
    expect = {}
    for loc, text in cells.items():
        f = by_loc.get(loc)
        if f is None:
            expect[loc] = (text, "unchanged")
        elif _norm(text) == f.text:
            expect[loc] = (f.masked_text, "applied")
        else:
            expect[loc] = (text, "skipped")
    got = {(r.source_path, r.container, r.row, r.col): (r.new_text, r.status)
           for r in intake.apply_masks_to_cells(spark, folder).collect()}
    assert got == expect
    report = collections.defaultdict(lambda: [0, 0, 0])
    for f in masked:
        if f.row >= 1 and f.col >= 1 and f.container and (f.masked_text or "").strip():
            report[f.source_path][0] += 1
        report[f.source_path]
    for (path, *_), (_, status) in expect.items():
        if path in report and status in ("applied", "skipped"):
            report[path][1 if status == "applied" else 2] += 1
    got_report = {r.source_path: [r.total, r.applied, r.skipped] for r in intake.mask_apply_report(spark, folder).collect()}
    assert got_report == dict(report)


def test_unicode_normalisation_forms_are_left_alone(spark):
    # Normalisation removes zero-width marks and folds dashes, but does not recompose Hangul.
    decomposed = unicodedata.normalize("NFD", "홍길동")
    df = spark.createDataFrame([(decomposed,)], "t string")
    from pyspark.sql import functions as F
    from sieve.functions.text import normalize_text
    assert df.select(normalize_text(F.col("t"))).first()[0] == decomposed


def _labels(rows):
    """What a report counted, as {stat: {label: n}}."""
    found = collections.defaultdict(dict)
    for r in rows:
        found[r.stat][r.label] = r.n
    return dict(found)


def test_breakdown_of_worked_cases(spark):
    # Made-up masked findings: what each adds to the report is written out below.
    findings = [("name", "홍*동"), ("name", " 홍*"), ("phone", "010-****-5678"), ("phone", "+82"), ("address", "서울특별시 중구 *"),
                ("email", "us**@example.com"), ("email", "nobody"), ("rrn", "900101-1******"), ("rrn", "051231-4******"), ("rrn", "900101-1234567"),
                ("passport", "m****5678"), ("passport", "X1"), ("driver_license", "11-**-******-**"), ("driver_license", "99-1"),
                ("card", "1234-****-****-5678"), ("card", "12"), ("name", "  "), ("phone", None)]
    got = _labels(R.pii_breakdown(spark.createDataFrame(findings, "pii_type string, text string")).collect())
    assert got == {
        "name_family": {"홍": 2}, "phone_prefix": {"010": 1, "82": 1}, "address_region": {"서울특별시": 1}, "email_domain": {"example.com": 1},
        "rrn_year": {"1990": 1, "2005": 1}, "rrn_month": {"01월": 1, "12월": 1}, "rrn_sex": {"남": 1, "여": 1},
        "passport_kind": {"M": 1, "OTHER": 1}, "dl_region": {"11(서울)": 1, "99(기타)": 1}, "card_bin4": {"1234": 1}}


def test_profile_of_worked_cases(spark):
    # Made-up people, again with the report written out.
    people = [("a@x.example", "010-1234-5678", "900101-1234567", "11-22-333333-44", "홍길동", "서울 중구"),
              ("b@c@x.example", "5678", "0501014", "A1", "*길동", "*서울 중구"), (" ", "12", "900101-9", None, "***", None)]
    got = _labels(R.profile_people(spark.createDataFrame(
        people, "email string, phone string, rrn string, driver_license string, name string, address string")).collect())
    assert got == {
        "email_domain_top10": {"x.example": 2}, "phone_last_4_counts": {"5678": 2}, "rrn_gender_counts": {"남자": 1, "여자": 1},
        "rrn_full_birth_year_counts": {"1990": 1, "2005": 1}, "dl_prefix_counts": {"11": 1, "A1": 1},
        "family_name_top10": {"홍": 1, "길": 1}, "address_region_top10": {"서울": 2}}


def test_reports_count_each_finding_once(spark, folder):
    """Labels of a type never count more than its findings, and those that every finding has count exactly as many."""
    masked = intake.mask_findings(spark, folder)
    sizes = {r.pii_type: r["count"] for r in masked.where(F.trim("text") != "").groupBy("pii_type").count().collect()}
    whole = collections.Counter()
    for r in intake.pii_breakdown_by_file(spark, folder).collect():
        whole[r.stat, r.label] += r.n
    sums = collections.Counter()
    for (stat, _), n in whole.items():
        sums[stat] += n
    assert sums["passport_kind"] == sizes["passport"] and sums["name_family"] == sizes["name"]
    assert sums["rrn_year"] == sums["rrn_month"] == sums["rrn_sex"] <= sizes["rrn"]
    for stat, found in _labels(intake.pii_breakdown(spark, folder).collect()).items():
        everything = sorted((-n, label) for (s, label), n in whole.items() if s == stat)
        capped = stat not in ("rrn_year", "rrn_month", "rrn_sex", "passport_kind")
        assert sorted((-n, label) for label, n in found.items()) == everything[:20 if capped else None]


def test_masks_only_cover_characters(spark, folder):
    """Masked values keep their length and show no character that was not there.

    Resident numbers get their hyphen if they lack it.
    """
    people = load(spark, folder, "person_rows")
    for field, mask in (("rrn", K.mask_rrn), ("phone", K.mask_phone), ("name", K.mask_name)):
        pairs = people.where(F.col(field).isNotNull()).select(F.trim(field).alias("a"), mask(F.trim(field)).alias("b")).collect()
        assert pairs
        for a, b in pairs:
            if field == "rrn":
                a, b = a.replace("-", ""), b.replace("-", "")
            assert len(a) == len(b), (field, a, b)
            assert all(y in (x, "*") for x, y in zip(a, b)), (field, a, b)


def _py_raw(u):
    import re
    try:
        p = urlparse(u)
    except ValueError:
        return None
    return {"url_length": len(u), "num_dots": u.count("."), "has_ip": int(bool(re.search(r"\d+\.\d+\.\d+\.\d+", u))),
            "num_special_chars": len(re.findall(r"[^\w]", u)), "has_at_symbol": int("@" in u),
            "path_length": len(p.path), "num_digits": len(re.findall(r"\d", u))}


def test_url_parts_and_features_on_the_corpus(spark, folder):
    import math
    import re
    urls = {r.url for r in load(spark, folder, "url_corpus").collect()}
    parts = {r.url: (r.scheme, r.host, r.path, r.valid) for r in urlscreen.url_parts(spark, folder).collect()}
    want_parts = {}
    for u in urls - {None}:
        try:
            p = urlparse(u)
            want_parts[u] = (p.scheme, p.hostname or "", p.path, True)
        except ValueError:
            want_parts[u] = (None, None, None, False)
    assert parts == want_parts
    raw = {r.url: r for r in urlscreen.url_features_raw(spark, folder).collect()}
    for u in urls - {None}:
        want = _py_raw(u)
        got = raw[u]
        assert (None if want is None else tuple(want.values())) == (
            None if got.url_length is None else tuple(got[k] for k in want or {})), u
    scaled = {r.url: r for r in urlscreen.url_features_scaled(spark, folder).collect()}
    for u in urls:
        norm = re.sub(r"^https?://", "", (u or "").strip())
        got = scaled[u]
        assert got.norm_url == norm
        want = _py_raw(norm)
        if want is None:
            assert got.url_length is None
            continue
        assert (got.url_length, got.has_ip, got.num_special_chars, got.has_at_symbol) == (
            int(want["url_length"] > 75), want["has_ip"], int(want["num_special_chars"] > 5), want["has_at_symbol"])
        for k in ("num_dots", "path_length", "num_digits"):
            assert abs(got[k] - math.log1p(want[k])) < 1e-12
