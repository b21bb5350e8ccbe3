"""Linked person records and planned questions, against plain Python on the small tables and on made-up rows."""

import collections
import itertools
import json
import os
import random

import pytest

from sieve.operators import components
from sieve.operators import people as PP
from sieve.operators import questions as Q
from sieve.operators.components import connected_components
from sieve.plans import intake, replies
from sieve.session import cut_lineage


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_components_of_chains_and_stars(spark):
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(20)] + [("s0", f"s{i}") for i in range(1, 200)] + [("x", "x"), (None, "c001")]
    found = collections.defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect():
        found[r.root].add(r.node)
    assert {k: len(v) for k, v in found.items()} == {"c000": 21, "s0": 200}


def test_rounds_of_linking_shrink(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "cut_lineage", lambda s, df, name: (out := cut_lineage(s, df, name), written.append((name, out.count())))[0])
    order = random.Random(1).sample(range(3000), 3000)
    found = components.connected_components(spark.createDataFrame(list(itertools.pairwise(order)), "a bigint, b bigint")).collect()
    assert len(found) == 3000 and {r.root for r in found} == {0}
    edges = [n for name, n in written if name == "edges"]
    assert edges[0] == 2999 and sum(edges) < 4 * edges[0]


def test_records_of_one_person(spark):
    # Made-up cells: records 1 and 2 share a phone, 2 and 3 an email, 4 nothing.
    cells = [(1, "연락처", "010-1234-5678"), (2, "연락처", "+82 10 1234 5678"), (2, "이메일", "A.b@Example.com"),
             (3, "이메일", "a.b@example.com"), (4, "이메일", "other@example.com"), (5, "비고", "메모"), (4, "이메일", "other@example.com")]
    rows = [(f"f{n % 2}.xlsx", "s", n, h, t) for n, h, t in cells]
    found = PP.link_records(spark.createDataFrame(rows, "source_path string, container string, row bigint, header string, text string"))
    got = {r.row: (r.person_id, r.n_records, r.n_files) for r in found.collect()}
    assert set(got) == {1, 2, 3, 4} and got[1] == got[2] == got[3] and got[1][1:] == (3, 2)
    assert got[4][0] != got[1][0] and got[4][1:] == (1, 1)


def test_only_shared_values_are_followed(spark, monkeypatch):
    # Made-up cells: of 50 records only the last two share a number.
    rows = [("f.xlsx", "s", n, "연락처", f"010-1234-{min(n, 48):04}") for n in range(50)]
    followed = []
    monkeypatch.setattr(PP, "connected_components", lambda edges: followed.append(edges.where("a <> b").count()) or connected_components(edges))
    found = PP.link_records(spark.createDataFrame(rows, "source_path string, container string, row bigint, header string, text string"))
    assert collections.Counter(r.n_records for r in found.collect()) == {1: 48, 2: 2}
    assert followed == [1]


def test_person_records_cover_every_typed_record(spark, folder):
    rows = intake.link_person_records(spark, folder).collect()
    keys = {(r.source_path, r.container, r.row) for r in rows}
    typed = {r.id for r in intake.classify_pii_job(spark, folder).collect() if r.pii_type in ("rrn", "phone", "email")}
    assert len(keys) == len(rows)
    assert keys == {(c.source_path, c.container, c.row) for c in intake.sheet_cells(spark, folder).collect() if c.id in typed}
    sizes = collections.Counter(r.person_id for r in rows)
    assert all(r.n_records == sizes[r.person_id] >= r.n_files >= 1 for r in rows)


def test_questions(spark):
    # Made-up people and plans.
    people = [("남", "30s", 1990), ("남", "30s", 1991), ("여", "30s", 1990), ("여", None, None)]
    table = spark.createDataFrame(people, "gender string, age_band string, birth_year int")
    plans = {
        1: {"filters": [{"column": "birth_year", "op": "EQ", "value": 1990}], "groupby": ["age_band", "nope", "gender"], "limit": 1},
        2: {"filters": [{"column": "nope", "op": "eq", "value": "x"}, {"column": "gender", "op": "eq", "value": ""}], "groupby": "age_band"},
        3: {"filters": [{"column": "gender", "op": "contains", "value": "^x"}], "groupby": ["nope"]},
        4: {"filters": [{"column": "gender", "op": "contains", "value": "^x"}], "groupby": ["gender"]},
        5: {}, 6: None,
        7: {"filters": [{"column": "gender", "op": "contains", "value": "a("}], "groupby": "gender"},
        8: {"filters": [{"column": "gender", "op": "contains", "value": "a("}]},
        9: {"filters": [{"column": "age_band", "op": "eq", "value": "30s"}, {"column": "gender", "op": "eq", "value": "남"}], "groupby": "gender"}}
    payloads = [(i, json.dumps(p) if p is not None else None) for i, p in plans.items()]
    got = sorted(Q.answer_questions(spark.createDataFrame(payloads, "reply_id bigint, payload string"), table).collect(),
                 key=lambda r: (r.reply_id, r.x))
    assert [tuple(r) for r in got] == [(1, "30s", "남", 1), (2, "", None, 1), (2, "30s", None, 3), (3, "all", None, 0),
                                       (5, "all", None, 4), (8, "all", None, 0), (9, "남", None, 2)]


def test_questions_about_no_column(spark):
    table = spark.createDataFrame([("남",), (None,)], "gender string")
    plans = spark.createDataFrame([(1, "{}"), (2, '{"groupby": "nope"}')], "reply_id bigint, payload string")
    assert sorted(tuple(r) for r in Q.answer_questions(plans, table).collect()) == [(1, "all", None, 2), (2, "all", None, 2)]
    assert Q.answer_questions(plans.limit(0), table).count() == 0


def test_questions_meet_counts_by_equal_keys(spark, small_dir):
    """No step compares every combination of values with every question."""
    people = PP.prepare_people(intake.people(spark, small_dir))
    questions = Q.read_questions(Q.read_plans(replies.extract_json_payloads(spark, small_dir), people.columns))
    met = Q.count_by_sets(people, questions).join(questions, ["used", "fixed", "wanted"])
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Expand" in plan


def test_planned_questions_match_plain_counts(spark, folder):
    people = [r.asDict() for r in PP.prepare_people(intake.people(spark, folder)).collect()]
    got = collections.defaultdict(dict)
    for r in replies.answer_planned_questions(spark, folder).collect():
        got[r.reply_id][r.x, r.category] = r.value
    plans = {r.reply_id: json.loads(r.payload) for r in replies.extract_json_payloads(spark, folder).collect()
             if r.prompt_kind == "plan" and r.payload}
    for reply, plan in plans.items():
        filters, keys = plan.get("filters") or [], plan.get("groupby") or []
        assert all(f["column"] == "region" and f["op"] == "contains" for f in filters)
        kept = [p for p in people if all(f["value"] in p["region"] for f in filters)]
        want = collections.Counter(((p[keys[0]] or "") if keys else "all", (p[keys[1]] or "") if len(keys) > 1 else None) for p in kept)
        best = sorted(want.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1] or ""))[:plan.get("limit") or None]
        assert got.pop(reply, {}) == dict(best)
    assert not got
