"""Queries checked against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sieve.plans import intake, urlscreen

CASES = [
    (intake.normalize_text_job, intake.NORMALIZED_TEXT_SQL),
    (intake.cell_ids, intake.CELL_IDS_SQL),
    (intake.map_headers, intake.MAPPED_HEADERS_SQL),
    (intake.dl_region_names, intake.DL_REGION_NAMES_SQL),
    (intake.table_to_cells, intake.PERSON_CELLS_SQL),
    (intake.pdf_table_cells, intake.TABLE_CELLS_SQL),
    (intake.pdf_word_cells, intake.WORD_CELLS_SQL),
    (intake.enrich_people, intake.ENRICHED_PEOPLE_SQL),
    (intake.count_all, intake.FEMALE_COUNT_SQL),
    (intake.value_counts, intake.AGE_BAND_COUNTS_SQL),
    (intake.crosstab_dense, intake.AGE_SEX_DENSE_SQL),
    (intake.prepare_people, intake.PREPARED_PEOPLE_SQL),
    (intake.group_counts, intake.REGION_SEX_COUNTS_SQL),
    (intake.demographic_report, intake.SEOUL_AGE_SEX_COUNTS_SQL),
    (urlscreen.merge_url_corpus, urlscreen.MERGED_CORPUS_SQL),
    (urlscreen.corpus_label_conflicts, urlscreen.CORPUS_LABEL_CONFLICTS_SQL),
    (urlscreen.load_blocklist, urlscreen.BLOCKLIST_SUMMARY_SQL),
    (urlscreen.blocklist_match, urlscreen.BLOCKLIST_MATCH_SQL),
    (urlscreen.daily_blocklist_hits, urlscreen.DAILY_BLOCKLIST_HITS_SQL),
    (urlscreen.late_url_checks, urlscreen.LATE_CHECKS_SQL),
]
TABLES = ["sheet_cells", "pdf_words", "pdf_grids", "person_rows", "url_corpus", "url_checks", "blocklist",
          "host_snapshot", "model_replies"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, tables, query, sql):
    folder, con = tables
    got = _rows(query(spark, folder).collect())
    want = _rows(con.execute(sql).fetchall())
    assert got == want
