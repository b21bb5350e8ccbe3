"""Reply payloads, file listing and JSON/CSV round trips."""

import os
import tempfile

from sieve.operators import payloads as PL
from sieve.sources import files as FS


def test_payload_shapes(spark):
    # Made-up model replies.
    texts = [
        (1, '{"analysis_text": "a", "chart_data": [{"x": "30s", "value": 4}, {"x": 3, "category": "남", "value": 1.5}]}'),
        (2, 'intro\n```json\n{"filters": [], "limit": 3}\n```\ntail {'),
        (3, '다음은 결과입니다.\n{"analysis_text": "only"}\n끝'),
        (4, '{"analysis_text": "cut", "chart_data": [{"x": "60s", "val'),
        (5, 'prose only'),
        (6, '```\n{"chart_data": []}\n```'),
        (7, '[1, 2]'),
    ]
    df = spark.createDataFrame([(i, "chart", t) for i, t in texts], "reply_id bigint, prompt_kind string, text string")
    got = {r.reply_id: (r.valid, r.chart_ok) for r in PL.extract_json_payloads(df).collect()}
    assert got == {1: (True, True), 2: (True, False), 3: (True, True), 4: (False, False), 5: (False, False),
                   6: (True, True), 7: (False, False)}
    pts = PL.chart_points(PL.extract_json_payloads(df)).orderBy("reply_id", "pos").collect()
    assert [(p.reply_id, p.pos, p.x, p.category, p.value) for p in pts] == [
        (1, 1, "30s", None, 4.0), (1, 2, "3", "남", 1.5)]


def test_jsonl_and_csv_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="sieve-files-")
    rows = [("i1", "name", "p", "xlsx", "s", 1, 2, "성명", None, ' 홍"길동​ '),
            ("i2", "email", "p", "pdf_text", "page=1", None, None, "", [50.0, 10.0, 70.0, 20.0], "a,b\nc")]
    df = spark.createDataFrame(rows, FS.FINDING_SCHEMA)
    FS.write_jsonl(df, os.path.join(folder, "j"))
    back = FS.read_jsonl(spark, os.path.join(folder, "j"), FS.FINDING_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    lines = [ln for f in sorted(os.listdir(os.path.join(folder, "j"))) if f.endswith(".json")
             for ln in open(os.path.join(folder, "j", f), encoding="utf-8")]
    hangul = [ln for ln in lines if "홍" in ln]
    assert len(hangul) == 1 and '"bbox":null' in hangul[0] and "\\u" not in hangul[0]
    assert all(ln.count('":') == 10 for ln in lines)
    FS.write_findings_csv(df, os.path.join(folder, "c"))
    csv = FS.read_csv_strings(spark, os.path.join(folder, "c"), FS.FINDING_COLUMNS).orderBy("id").collect()
    assert csv[0].text == ' 홍"길동​ ' and csv[0].row == "1" and csv[0].bbox is None
    assert csv[1].bbox == "[50.0,10.0,70.0,20.0]" and csv[1].text == "a,b\nc" and csv[1].row is None


def test_findings_csv_reads_back_typed(spark):
    folder = tempfile.mkdtemp(prefix="sieve-csv-")
    rows = [("i1", "email", "p", "pdf_text", "page=1", None, None, "", [50.0, 10.0, 70.0, 20.0], "x@y.example"),
            ("i2", "name", "p", "xlsx", "s", 3, 2, "성명", None, "홍길동")]
    df = spark.createDataFrame(rows, FS.FINDING_SCHEMA)
    FS.write_findings_csv(df, os.path.join(folder, "f"))
    back = FS.read_findings_csv(spark, os.path.join(folder, "f"))
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_blocklist_skips_its_header(spark):
    from sieve.operators import urls as UR
    folder = tempfile.mkdtemp(prefix="sieve-blcsv-")
    path = os.path.join(folder, "blocklist.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("url\nhttp://bad.example.com\n https://go.example/AbC \n")
    got = sorted(r.url for r in UR.read_blocklist(spark, path, os.path.join(folder, "absent")).collect())
    assert got == [" https://go.example/AbC ", "http://bad.example.com"]
    assert UR.read_blocklist(spark, os.path.join(folder, "absent")).count() == 0


def test_read_table_by_extension(spark):
    import json as _json
    import pytest
    folder = tempfile.mkdtemp(prefix="sieve-tables-")
    with open(os.path.join(folder, "t.csv"), "w", encoding="utf-8") as f:
        f.write('name,rrn\n홍길동,"0501014234567"\n')
    with open(os.path.join(folder, "t.json"), "w", encoding="utf-8") as f:
        _json.dump([{"name": "홍길동", "n": 1}, {"name": "김철수", "n": 2}], f, ensure_ascii=False)
    with open(os.path.join(folder, "t.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"name": "홍길동"}\n\n{"name": "김철수"}\n')
    csv = FS.read_table(spark, os.path.join(folder, "t.csv")).collect()
    assert [tuple(r) for r in csv] == [("홍길동", "0501014234567")]
    assert sorted(r["name"] for r in FS.read_table(spark, os.path.join(folder, "t.json")).collect()) == ["김철수", "홍길동"]
    assert FS.read_table(spark, os.path.join(folder, "t.jsonl")).count() == 2
    for unsupported in ("t.txt", "t.xlsx"):
        with pytest.raises(ValueError):
            FS.read_table(spark, os.path.join(folder, unsupported))


def test_files_are_found_in_any_letter_case(spark, tmp_path):
    for name in ("a.xLsX", "sub/b.pDF", "c.txt", "d.xlsx.bak"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x")
    found = FS.discover_files(spark, [str(tmp_path), str(tmp_path / "missing")]).collect()
    assert sorted((os.path.basename(r.path), r.kind) for r in found) == [("a.xLsX", "xlsx"), ("b.pDF", "pdf")]
    flat = FS.discover_files(spark, [str(tmp_path)], recursive=False).collect()
    assert [os.path.basename(r.path) for r in flat] == ["a.xLsX"]


def test_payload_validity_is_strict(spark):
    # Made-up replies: trailing text, two objects, duplicate keys, NaN, and a fenced object with a tail inside.
    texts = {1: '{"a": 1} and more {', 2: 'x {"a": 1}, {"b": 2} y', 3: '{"analysis_text": "a", "analysis_text": "b"}',
             4: '{"chart_data": [{"x": "a", "value": NaN}]}', 5: '```json\n{"a": 1} trailing\n```',
             6: '{"chart_data": {"x": 1}}', 7: '{"chart_data": [{"x": 2, "value": "3.5"}, 7]}',
             8: 'use {braces} so:\n```json\n{"a": 1}\n```', 9: ' ```json {\n{"a": 1}\n``` '}
    df = spark.createDataFrame([(i, "chart", t) for i, t in texts.items()], "reply_id bigint, prompt_kind string, text string")
    got = {r.reply_id: (r.valid, r.chart_ok) for r in PL.extract_json_payloads(df).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (True, True), 4: (True, True), 5: (True, False),
                   6: (True, True), 7: (True, True), 8: (False, False), 9: (True, False)}
    pts = sorted((p.reply_id, p.pos, p.x, p.value) for p in PL.chart_points(PL.extract_json_payloads(df)).collect()
                 if p.value is None or p.value == p.value)
    assert (7, 1, "2", 3.5) in pts and (7, 2, None, None) in pts
    assert not [p for p in pts if p[0] == 6]
