"""Physical plans: no Python evaluation outside the file jobs, and scans read only needed columns."""

import re

import pytest

from sieve.plans import intake, replies, urlscreen

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")
JVM_ONLY = [intake.detect_pii, intake.mask_findings, intake.pii_breakdown, intake.pivot_people,
            intake.drop_audit, intake.assemble_lines, intake.profile_people, intake.column_pii_profile,
            urlscreen.url_features_scaled, urlscreen.top_checked_hosts, urlscreen.merge_url_corpus,
            urlscreen.lateness_quantiles_approx, replies.reply_chart_points]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_in_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(intake.dl_region_names(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<driver_license:string>"]
    plan = _plan(urlscreen.late_url_checks(spark, small_dir))
    assert "url" not in re.findall(r"ReadSchema: (struct<[^>]*>)", plan)[0].replace("url_", "")


def test_scan_detects_from_the_input_tables(spark, small_dir, monkeypatch):
    read = {}
    write = intake.cut_lineage
    monkeypatch.setattr(intake, "cut_lineage", lambda s, df, name: read.update({name: df.inputFiles()}) or write(s, df, name))
    intake.scan_documents(spark, small_dir)
    assert set(read["scan-findings"]) == set(read["scan-cells"])
    assert not any("scan-cells" in path for path in read["scan-findings"])


def test_dedupe_sorts_each_text_once(spark, small_dir):
    plan = _plan(intake.dedupe_findings(spark, small_dir))
    partial = next(line for line in plan.split("\n") if "partial_min" in line)
    assert "partial_min_by" not in partial


@pytest.mark.parametrize("query", [intake.pii_breakdown, intake.pii_breakdown_by_file, intake.mask_uniqueness],
                         ids=lambda q: q.__name__)
def test_generated_methods_can_be_compiled(spark, small_dir, query, capsys):
    """Java only interprets methods of more than 8,000 bytes, which takes many times as long."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        query(spark, small_dir).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
