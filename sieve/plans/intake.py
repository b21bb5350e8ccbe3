"""Intake-scan jobs over extracted document tables.

Each job takes a Spark session and the folder holding the input tables
(``sheet_cells``, ``pdf_words``, ``pdf_grids``, ``person_rows``) and returns a
lazy DataFrame. The jobs compose the operators in ``sieve.operators``; the
shared stages (typed cells, findings, masked findings) are built by the
helpers below so every report reads the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.detect import DETECTION_ORDER, detector_flags, header_fallback, classify_pii
from sieve.functions.text import normalize_text
from sieve.operators import anonymity as AN
from sieve.operators import cells as C
from sieve.operators import exposure as EX
from sieve.operators import findings as FD
from sieve.operators import masking as M
from sieve.operators import people as PP
from sieve.operators import redaction as RD
from sieve.operators import reports as R
from sieve.operators.filters import apply_filters
from sieve.operators.rows import keep_where
from sieve.session import cut_lineage, load, new_path
from sieve.sources import files as FS

AS_OF = "2025-01-01"
LINE_TOLERANCE = 2.5


# ---- shared stages -------------------------------------------------------

def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extracted spreadsheet cells, typed to the cell schema."""
    return C.as_cells(load(spark, data_dir, "sheet_cells"))


def document_cells(spark: SparkSession, data_dir: str, pdf_mode: str = "both",
                   with_lines: bool = True) -> DataFrame:
    """Sheet, word, table and line cells of every file, with order keys."""
    return C.all_cells(sheet_cells(spark, data_dir), load(spark, data_dir, "pdf_words"),
                       load(spark, data_dir, "pdf_grids"), LINE_TOLERANCE, pdf_mode, with_lines)


def findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated findings of all cells and lines."""
    return FD.detect_pii(document_cells(spark, data_dir))


def sheet_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of spreadsheet cells only (no PDF lines, so no inline names)."""
    return FD.detect_pii(sheet_cells(spark, data_dir), inline=False)


def masked_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings with their text replaced by its mask."""
    return M.mask_findings(findings(spark, data_dir))


def masked_sheet_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet findings with their text replaced by its mask."""
    return M.mask_findings(sheet_findings(spark, data_dir))


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide person table, one row per person."""
    return load(spark, data_dir, "person_rows")


# ---- cells ---------------------------------------------------------------

def normalize_text_job(spark, data_dir):
    """Every sheet cell's text as detection sees it."""
    return sheet_cells(spark, data_dir).select(
        "id", "source_path", "container", "row", "col", "text",
        F.coalesce(normalize_text(F.col("text")), F.lit("")).alias("norm_text"))


def cell_ids(spark, data_dir):
    """Recomputed cell ids checked against the stored ones."""
    cells = sheet_cells(spark, data_dir).select("id", "source_path", "container", "row", "col", "text")
    d = cells.groupBy("source_path", "container", "row", "col", "text").agg(F.min("id").alias("id"),
                                                                            F.max("id").alias("id_max"))
    new_id = C.xlsx_cell_id(F.col("source_path"), F.col("container"), F.col("row"), F.col("col"), F.col("text"))
    return d.select("source_path", "container", "row", "col", new_id.alias("new_id"),
                    ((new_id == F.col("id")) & (new_id == F.col("id_max"))).alias("matches"))


def table_to_cells(spark, data_dir):
    """The wide person table melted into cells."""
    return C.table_to_cells(people(spark, data_dir))


def pdf_word_cells(spark, data_dir):
    """PDF words as cells: trimmed, blanks dropped, box kept as bbox."""
    return C.pdf_word_cells(load(spark, data_dir, "pdf_words"))


def pdf_table_cells(spark, data_dir):
    """PDF table grids as cells, the first grid row serving as the header."""
    return C.pdf_table_cells(load(spark, data_dir, "pdf_grids"))


def assemble_lines(spark, data_dir):
    """PDF words grouped into text lines per page (tolerance 2.5 points, anchored on each line's first word)."""
    return C.assemble_lines(load(spark, data_dir, "pdf_words"), LINE_TOLERANCE)


def union_cells(spark, data_dir):
    """Every cell of every file: sheet cells, PDF words, PDF table cells and assembled lines."""
    return C.as_cells(document_cells(spark, data_dir))


def inline_names(spark, data_dir):
    """Names written inline as '성명: 이름' in assembled PDF lines, one per line."""
    return FD.inline_names(assemble_lines(spark, data_dir))


# ---- detection -----------------------------------------------------------

def pii_type_flags(spark, data_dir):
    """Each detector evaluated on its own, per distinct cell."""
    cells = C.distinct_cells(sheet_cells(spark, data_dir)).withColumn("_n", normalize_text(F.col("text")))
    flags = detector_flags(F.col("_n"), F.col("header"))
    return cells.select("id", *[flags[t].alias(f"is_{t}") for t in DETECTION_ORDER])


def classify_pii_job(spark, data_dir):
    """Each distinct sheet cell's normalised text and its detector type (first detector wins)."""
    cells = C.distinct_cells(sheet_cells(spark, data_dir)).withColumn("norm_text", normalize_text(F.col("text")))
    return cells.select("id", "norm_text", classify_pii(F.col("norm_text"), F.col("header")).alias("pii_type"))


def header_fallback_job(spark, data_dir):
    """Sheet cells the detectors missed that an exact header match still types."""
    cells = C.distinct_cells(sheet_cells(spark, data_dir)).withColumn("_n", normalize_text(F.col("text")))
    typed = cells.withColumn("_c", classify_pii(F.col("_n"), F.col("header"))).withColumn(
        "pii_type", header_fallback(F.col("_n"), F.col("header")))
    return keep_where(typed, F.col("_c").isNull() & F.col("pii_type").isNotNull()).select(
        "id", "header", "text", "pii_type")


def detect_pii(spark, data_dir):
    """Typed, normalised and deduplicated findings of all cells and PDF lines."""
    return findings(spark, data_dir).select(*FD.FINDING_COLUMNS)


def dedupe_findings(spark, data_dir):
    """Sheet findings deduplicated by location and type, keeping the first in a fixed order."""
    return FD.dedupe_findings(FD.typed_findings(sheet_cells(spark, data_dir), inline=False), "by_location")


def dedupe_findings_by_text(spark, data_dir):
    """Sheet findings merged by equal type and value within one column of one sheet."""
    return FD.dedupe_findings(FD.typed_findings(sheet_cells(spark, data_dir), inline=False), "by_text")


def drop_audit(spark, data_dir):
    """Sheet cells rejected by detection or by dedupe, with the reason; findings plus drops cover every cell."""
    return FD.drop_audit(sheet_cells(spark, data_dir), inline=False).select(
        "id", "source_path", "container", "row", "col", "header", "text", "pii_type", "drop_reason", "norm_text")


def duplicate_locations(spark, data_dir):
    """Sheet locations that carry more than one typed row, with their types and texts."""
    return FD.duplicate_locations(sheet_cells(spark, data_dir))


# ---- masking -------------------------------------------------------------

def mask_findings(spark, data_dir):
    """Every finding with its text masked by its type; rows and ids unchanged."""
    return masked_findings(spark, data_dir).select(*FD.FINDING_COLUMNS)


def redact_text_in_place(spark, data_dir):
    """Cell texts and document lines with only the personal data inside them masked."""
    cells = C.distinct_cells(sheet_cells(spark, data_dir)).select(
        "source_path", "id", "text", "header", F.lit(False).alias("is_line"))
    lines = assemble_lines(spark, data_dir).select(
        "source_path", F.col("line_id").alias("id"), "text", F.lit("").alias("header"), F.lit(True).alias("is_line"))
    return RD.redact_in_place(cells.unionByName(lines))


def mask_person_table(spark, data_dir):
    """The wide person table with every personal field masked by its type."""
    return M.mask_person_table(people(spark, data_dir))


def reconcile_ids(spark, data_dir):
    """One row checking that masking kept every finding: counts and missing or extra ids."""
    before = cut_lineage(spark, findings(spark, data_dir), "findings")
    return M.reconcile_ids(before, cut_lineage(spark, M.mask_findings(before), "masked-findings"))


def residual_pii_after_masking(spark, data_dir):
    """Masked findings whose masked text is still detected as personal data."""
    both = M.mask_findings(findings(spark, data_dir), output_mode="both")
    return M.residual_pii(both)


def _sheet_edits(spark, data_dir) -> DataFrame:
    """Sheet findings with the detected text and its mask side by side."""
    return M.mask_findings(sheet_findings(spark, data_dir), output_mode="both")


def _masked_cells(spark, data_dir, edits: DataFrame) -> DataFrame:
    """Each sheet location with the outcome of its edit."""
    cells = sheet_cells(spark, data_dir).select("source_path", "container", "row", "col", "text")
    locs = cells.groupBy("source_path", "container", "row", "col").agg(F.min("text").alias("text"))
    return M.apply_masks(locs, edits)


def apply_masks_to_cells(spark, data_dir):
    """Each sheet cell with its new text: the mask where the cell still holds the detected value."""
    return _masked_cells(spark, data_dir, _sheet_edits(spark, data_dir))


def mask_apply_report(spark, data_dir):
    """Per workbook: mask edits counted, applied and skipped."""
    edits = cut_lineage(spark, _sheet_edits(spark, data_dir), "sheet-edits")
    return M.mask_apply_report(edits, _masked_cells(spark, data_dir, edits))


def noisy_pii_counts(spark, data_dir):
    """How many people have each kind of personal data exposed in sheets, with noise that hides any one of them."""
    return EX.noisy_counts(sheet_findings(spark, data_dir))


def pseudonymised_findings(spark: SparkSession, data_dir: str, key: bytes, previous_key: bytes) -> DataFrame:
    """Every finding with keyed tokens in place of its value and id, for tables that leave the house but must still join."""
    return EX.pseudonymise(findings(spark, data_dir).select(*FD.FINDING_COLUMNS), key, previous_key)


# ---- people --------------------------------------------------------------

def breach_notice_people(spark, data_dir):
    """Every person in the intake workbooks, with the kinds of data exposed and a way to reach them."""
    cells = sheet_cells(spark, data_dir)
    return PP.breach_notices(FD.detect_pii(cells, inline=False), PP.link_records(cells))


def k_anonymous_people(spark, data_dir):
    """Sex, birth year and region of all people, in groups of five or more, as exact as that allows."""
    everyone = PP.prepare_people(people(spark, data_dir).dropDuplicates(PP.PERSON_KEY))
    return AN.k_anonymous(everyone, k=5)


def map_headers(spark, data_dir):
    """Each distinct sheet header with the person field it fills (exact match) and its cell count."""
    cells = sheet_cells(spark, data_dir)
    return cells.groupBy("header").agg(F.count("*").alias("n_cells")).select(
        "header", PP.header_field(F.col("header")).alias("field"), "n_cells")


def pivot_people(spark, data_dir):
    """Masked sheet findings turned into one row per person with six named fields."""
    return PP.pivot_people(masked_sheet_findings(spark, data_dir))


def prepare_people(spark, data_dir):
    """Person rows with sex, birth year, age band and official region name (lenient RRN rule)."""
    return PP.prepare_people(people(spark, data_dir), AS_OF).select(
        "source_path", "container", "row", "gender", "birth_year", "age_band", "region")


def enrich_people(spark, data_dir):
    """Person rows with strict-rule RRN attributes and per-field labels for ad hoc counts."""
    return PP.enrich_people(people(spark, data_dir), AS_OF).select(
        "source_path", "container", "row", "gender", "birth_year", "birth_month", "age", "age_band",
        "region_first", "dl_region", "email_domain", "phone_first3", "phone_first2", "passport_head",
        "card_bin4", "family_name")


def decode_rrn(spark, data_dir):
    """Each distinct resident number decoded under the four rules side by side."""
    return PP.decode_rrn_table(people(spark, data_dir))


def link_person_records(spark, data_dir):
    """Sheet records that share resident numbers, phones or emails, also through other records, as one person."""
    return PP.link_records(sheet_cells(spark, data_dir))


def dl_region_names(spark, data_dir):
    """Each distinct licence number with its region code, region name and row count."""
    return PP.dl_region_names(people(spark, data_dir))


def filter_people_strict(spark, data_dir):
    """Enriched people kept by ANDed filters with strict semantics (an example selection)."""
    enriched = PP.enrich_people(people(spark, data_dir), AS_OF).select(
        *PP.PERSON_KEY, "gender", "birth_year", "region_first", "email_domain")
    kept = apply_filters(enriched, [
        ("gender", "eq", "남"),
        ("birth_year", "between", (1980, 1999)),
        ("region_first", "startswith", "서울"),
        ("email_domain", "in", ["example.com", "example.co.kr"]),
    ], mode="strict")
    return kept


def filter_people_lenient(spark, data_dir):
    """Prepared people kept by ANDed filters with lenient semantics (an example selection)."""
    prepared = PP.prepare_people(people(spark, data_dir), AS_OF).select(*PP.PERSON_KEY, "region", "email", "gender")
    kept = apply_filters(prepared, [
        ("region", "CONTAINS", "서울|경기"),
        ("email", "endswith", ".kr"),
        ("nickname", "eq", "x"),
        ("gender", "eq", ""),
    ], mode="lenient")
    return kept.select("source_path", "container", "row", "region", "email")


def count_all(spark, data_dir):
    """Enriched women counted as one labelled row, 0 when none."""
    enriched = PP.enrich_people(people(spark, data_dir), AS_OF).select("gender")
    return R.count_all(apply_filters(enriched, [("gender", "eq", "여")]))


def value_counts(spark, data_dir):
    """Enriched people per age band, missing bands labelled."""
    return R.value_counts(PP.enrich_people(people(spark, data_dir), AS_OF), "age_band")


def crosstab_dense(spark, data_dir):
    """Dense age band by sex counts with zero cells filled in."""
    return R.crosstab_dense(PP.enrich_people(people(spark, data_dir), AS_OF), "age_band", "gender")


def group_counts(spark, data_dir):
    """Prepared people per observed (region, sex) pair."""
    return R.group_counts(PP.prepare_people(people(spark, data_dir), AS_OF), ["region", "gender"])


def sort_counts(spark, data_dir):
    """Prepared people per age band and sex, in the order in which a chart shows the labels."""
    return R.sort_counts(R.group_counts(PP.prepare_people(people(spark, data_dir), AS_OF), ["age_band", "gender"]))


def reidentification_risk(spark, data_dir):
    """How many people sex, birth year and region still single out; masks leave all three readable."""
    prepared = PP.prepare_people(people(spark, data_dir), AS_OF)
    return R.people_per_group(prepared, PP.PERSON_KEY, ["gender", "birth_year", "region"])


def chart_series(spark, data_dir):
    """Zero-filled region by sex counts with each cell's share, ready for a chart."""
    return R.chart_series(group_counts(spark, data_dir))


def demographic_report(spark, data_dir):
    """People from Seoul by age band and sex, with the grand total on every row."""
    prepared = PP.prepare_people(people(spark, data_dir), AS_OF)
    return R.demographic_report(prepared, region_pattern="서울")


def masked_people_age_sex_counts(spark, data_dir):
    """People from masked sheet findings, counted by age band and sex.

    The masked person table is written to the shared folder first, as the
    scan would hand it on, and the counts read it back.
    """
    person_table = cut_lineage(spark, pivot_people(spark, data_dir), "masked-people")
    prepared = PP.prepare_people(person_table, AS_OF)
    return R.group_counts(prepared, ["age_band", "gender"])


def profile_people(spark, data_dir):
    """Seven label distributions describing the person table."""
    return R.profile_people(people(spark, data_dir))


# ---- finding reports -----------------------------------------------------

def pii_type_counts(spark, data_dir):
    """Findings per personal-data type, all eight types listed."""
    return R.type_counts(findings(spark, data_dir))


def pii_breakdown(spark, data_dir):
    """Ten label distributions over masked findings, as the summary charts show them."""
    return R.pii_breakdown(masked_findings(spark, data_dir))


def pii_breakdown_by_file(spark, data_dir):
    """The ten distributions for each file, to find the files that expose the most."""
    return R.pii_breakdown_by_file(masked_findings(spark, data_dir))


def pii_exposure_by_file(spark, data_dir):
    """Per file and type: findings and distinct exposed values."""
    return R.exposure_by_file(findings(spark, data_dir))


def approx_distinct_pii_values(spark, data_dir):
    """Approximate distinct exposed values per type (HyperLogLog)."""
    return R.approx_distinct_values(findings(spark, data_dir))


def top_k_counts(spark, data_dir):
    """Ten most frequent family names among detected names, per workbook."""
    # Sheet findings dedupe exactly as they do among all cells: every dedupe key holds the file path.
    names = sheet_findings(spark, data_dir).where(F.col("pii_type") == "name")
    counts = names.groupBy("source_path", F.left(F.col("text"), F.lit(1)).alias("label")).agg(
        F.count("*").alias("n"))
    return R.top_k(counts, ["source_path"], 10)


def mask_uniqueness(spark, data_dir):
    """How many masked values of each type still identify a single original value."""
    return R.mask_uniqueness(M.mask_findings(findings(spark, data_dir), output_mode="both"))


def column_pii_profile(spark, data_dir):
    """Per sheet column: locations, findings, their share and the main type."""
    cells = sheet_cells(spark, data_dir)
    return R.column_profile(cells, sheet_findings(spark, data_dir))


# ---- files ---------------------------------------------------------------

def write_findings_jsonl(spark, data_dir):
    """Findings written as JSON lines to a new folder and read back with the finding schema."""
    path = new_path(spark, "findings-jsonl")
    FS.write_jsonl(findings(spark, data_dir).select(*FD.FINDING_COLUMNS), path)
    return FS.read_jsonl(spark, path, FS.FINDING_SCHEMA)


def write_findings_csv(spark, data_dir):
    """Findings written as CSV to a new folder and read back as text columns."""
    path = new_path(spark, "findings-csv")
    FS.write_findings_csv(findings(spark, data_dir), path)
    return FS.read_csv_strings(spark, path, FS.FINDING_COLUMNS)


def masked_export_people(spark, data_dir):
    """The masked person table exported as CSV and read back as text."""
    path = new_path(spark, "people-csv")
    people_cols = PP.PERSON_KEY + PP.PIVOT_FIELDS
    FS.write_csv(pivot_people(spark, data_dir).select(*people_cols), path)
    return FS.read_csv_strings(spark, path, people_cols)


def scan_documents(spark, data_dir, pdf_mode: str = "both", line_tolerance: float = LINE_TOLERANCE,
                   aggregate_lines: bool = True, dedupe_mode: str = "by_location"):
    """Per file: cells extracted, findings detected, and an error column, null as extracted files are readable.

    ``pdf_mode`` ('text', 'table' or 'both') picks the PDF extractions,
    ``aggregate_lines`` adds assembled lines (and their inline names) to
    detection, ``line_tolerance`` is the line grouping tolerance in points.
    The cell table and the finding table are written once to the shared
    folder; the manifest is two grouped counts over them.
    """
    words, grids = load(spark, data_dir, "pdf_words"), load(spark, data_dir, "pdf_grids")

    def extracted(with_lines: bool) -> DataFrame:
        return C.all_cells(sheet_cells(spark, data_dir), words, grids, line_tolerance, pdf_mode, with_lines)

    cells = cut_lineage(spark, extracted(with_lines=False), "scan-cells")
    # Detection starts from the input tables: a task that reads the dense cell table gets far more rows to sort.
    found = cut_lineage(spark, FD.detect_pii(extracted(aggregate_lines), dedupe_mode=dedupe_mode), "scan-findings")
    files = sheet_cells(spark, data_dir).select("source_path").unionByName(words.select("source_path")).unionByName(
        grids.select("source_path")).distinct()
    return files.join(scan_manifest(cells, found), "source_path", "left").select(
        "source_path", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        F.coalesce("pii_rows", F.lit(0)).cast("bigint").alias("pii_rows"),
        F.lit(None).cast("string").alias("error"))


def scan_manifest(cells: DataFrame, found: DataFrame) -> DataFrame:
    """One row for each file with cells or findings: n_cells and pii_rows."""
    n_cells = cells.groupBy("source_path").agg(F.count("*").alias("n_cells"))
    n_found = found.groupBy("source_path").agg(F.count("*").alias("pii_rows"))
    return n_cells.join(n_found, "source_path", "full")


# ---- reference SQL (DuckDB) for the queries SQL can state --------------------

# Unicode whitespace (Python's str.isspace set) as an RE2 class.
_WS_RE2 = r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# U+2010..U+2014 become '-', and U+200B, U+200C, U+200D, U+FEFF, U+2060 are deleted.
_FOLD_FROM = " || ".join(f"chr({c})" for c in (0x2010, 0x2011, 0x2012, 0x2013, 0x2014,
                                               0x200B, 0x200C, 0x200D, 0xFEFF, 0x2060))

NORMALIZED_TEXT_SQL = f"""
SELECT id, source_path, container, row, col, text,
       regexp_replace(regexp_replace(translate(text, {_FOLD_FROM}, '-----'), '{_WS_RE2}+', ' ', 'g'),
                      '^ | $', '', 'g') AS norm_text
FROM sheet_cells
"""

CELL_IDS_SQL = """
SELECT source_path, container, row, col, new_id, bool_and(id = new_id) AS matches FROM (
  SELECT source_path, container, row, col, id,
         substr(sha256(concat_ws('||', source_path, 'xlsx', container, CAST(row AS VARCHAR), CAST(col AS VARCHAR),
                                 substr(text, 1, 50))), 1, 16) AS new_id
  FROM sheet_cells) t
GROUP BY source_path, container, row, col, new_id
"""

MAPPED_HEADERS_SQL = """
SELECT header,
       CASE WHEN header IN ('주소', '집주소') THEN 'address'
            WHEN header IN ('운전면허번호', '운전면허') THEN 'driver_license'
            WHEN header IN ('Email 주소', '이메일') THEN 'email'
            WHEN header IN ('성명', '이름') THEN 'name'
            WHEN header IN ('연락처', '전화번호') THEN 'phone'
            WHEN header IN ('주민등록번호', '주민번호') THEN 'rrn' END AS field,
       COUNT(*) AS n_cells
FROM sheet_cells GROUP BY header
"""

DL_REGION_NAMES_SQL = """
SELECT driver_license, code,
       CASE code WHEN '11' THEN '서울' WHEN '12' THEN '부산' WHEN '13' THEN '경기' WHEN '14' THEN '강원'
                 WHEN '15' THEN '충북' WHEN '16' THEN '충남' WHEN '17' THEN '전북' WHEN '18' THEN '전남'
                 WHEN '19' THEN '경북' WHEN '20' THEN '경남' WHEN '21' THEN '제주' ELSE '기타' END AS region_name,
       n
FROM (SELECT driver_license, nullif(regexp_extract(driver_license, '^([0-9]{2})-', 1), '') AS code,
             COUNT(*) AS n
      FROM person_rows WHERE driver_license IS NOT NULL GROUP BY driver_license) t
"""

PERSON_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT substr(sha256(concat_ws('||', source_path, 'xlsx', container, CAST(row AS VARCHAR), '{i}',
                                  substr({f}, 1, 50))), 1, 16) AS id,
           source_path, 'xlsx' AS source_type, container, row, {i} AS col, '{f}' AS header,
           CAST(NULL AS DOUBLE[]) AS bbox, {f} AS text
    FROM person_rows WHERE {f} IS NOT NULL"""
    for i, f in enumerate(["address", "driver_license", "email", "name", "phone", "rrn", "passport", "card"], 1))

TABLE_CELLS_SQL = f"""
WITH r AS (
  SELECT source_path, page, table_no, grid[1] AS hdr, UNNEST(grid[2:]) AS vals,
         generate_subscripts(grid[2:], 1) AS row
  FROM pdf_grids),
c AS (
  SELECT source_path, page, table_no, hdr, row, UNNEST(vals) AS v, generate_subscripts(vals, 1) AS col FROM r),
t AS (
  SELECT *, regexp_replace(v, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS text FROM c)
SELECT substr(sha256(concat_ws('||', source_path, 'pdf_table', CAST(page AS VARCHAR), CAST(table_no AS VARCHAR),
                               CAST(row AS VARCHAR), CAST(col AS VARCHAR), substr(text, 1, 50))), 1, 16) AS id,
       source_path, 'pdf_table' AS source_type, 'page=' || page || ',table_' || table_no AS container,
       CAST(row AS BIGINT) AS row, CAST(col AS INTEGER) AS col,
       coalesce(regexp_replace(hdr[col], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), '') AS header,
       CAST(NULL AS DOUBLE[]) AS bbox, text
FROM t WHERE text IS NOT NULL AND text <> ''
"""

# The strict RRN rule over person_rows, shared by the enriched-people counts below.
_STRICT_PEOPLE = f"""
WITH p AS (SELECT regexp_replace(coalesce(rrn, ''), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS s FROM person_rows),
d AS (SELECT CASE WHEN regexp_matches(s, '^[0-9]{{6}}-?[0-9]{{7}}$') THEN replace(s, '-', '') END AS g FROM p),
e AS (SELECT CASE WHEN substr(g, 7, 1) IN ('1', '3') THEN '남' WHEN substr(g, 7, 1) IN ('2', '4') THEN '여' END
               AS gender,
             CASE WHEN substr(g, 7, 1) IN ('1', '2') THEN 1900 + CAST(substr(g, 1, 2) AS INTEGER)
                  WHEN substr(g, 7, 1) IN ('3', '4') THEN 2000 + CAST(substr(g, 1, 2) AS INTEGER) END AS birth_year
      FROM d),
f AS (SELECT gender, CAST(floor((2025 - birth_year) / 10.0) * 10 AS BIGINT) || 's' AS age_band FROM e)
"""

FEMALE_COUNT_SQL = _STRICT_PEOPLE + "SELECT 'all' AS x, COUNT(*) FILTER (WHERE gender = '여') AS value FROM f"

AGE_BAND_COUNTS_SQL = _STRICT_PEOPLE + "SELECT coalesce(age_band, '(빈값)') AS x, COUNT(*) AS value FROM f GROUP BY 1"

AGE_SEX_DENSE_SQL = _STRICT_PEOPLE + """
, k AS (SELECT age_band, gender FROM f WHERE age_band IS NOT NULL AND gender IS NOT NULL)
SELECT x.age_band AS x, c.gender AS category,
       (SELECT COUNT(*) FROM k WHERE k.age_band = x.age_band AND k.gender = c.gender) AS value
FROM (SELECT DISTINCT age_band FROM k) x, (SELECT DISTINCT gender FROM k) c
"""

_WS_CHARS = _WS_RE2[1:-1]

# The lenient RRN rule and the official region name over person_rows, shared by the prepared-people queries.
_PREPARED_PEOPLE = f"""
WITH p AS (
  SELECT source_path, container, row,
         regexp_replace(replace(coalesce(rrn, ''), '-', ''), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS s,
         regexp_extract(regexp_replace(coalesce(address, ''), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'),
                        '^[^{_WS_CHARS}]+', 0) AS tok
  FROM person_rows),
d AS (
  SELECT *, CASE WHEN regexp_matches(substr(s, 7, 1), '^[0-9]$') THEN substr(s, 7, 1) END AS g,
         CASE WHEN regexp_matches(s, '^[0-9]{{2}}') THEN CAST(substr(s, 1, 2) AS INTEGER) END AS yy
  FROM p),
e AS (
  SELECT *, CASE WHEN g IS NULL THEN '' WHEN CAST(g AS INTEGER) % 2 = 1 THEN '남' ELSE '여' END AS gender,
         CASE WHEN g IN ('1', '2', '5', '6', '9', '0') THEN 1900 + yy
              WHEN g IN ('3', '4', '7', '8') THEN 2000 + yy END AS birth_year
  FROM d),
f AS (
  SELECT source_path, container, row, gender, birth_year,
         CASE WHEN birth_year IS NULL THEN ''
              WHEN greatest(2025 - birth_year, 0) >= 100 THEN '100s+'
              ELSE CAST(floor(greatest(2025 - birth_year, 0) / 10.0) * 10 AS BIGINT) || 's' END AS age_band,
         CASE WHEN tok = '' THEN ''
              WHEN starts_with(tok, '서울') THEN '서울특별시'
              WHEN starts_with(tok, '부산') THEN '부산광역시'
              WHEN starts_with(tok, '대구') THEN '대구광역시'
              WHEN starts_with(tok, '인천') THEN '인천광역시'
              WHEN starts_with(tok, '광주') THEN '광주광역시'
              WHEN starts_with(tok, '대전') THEN '대전광역시'
              WHEN starts_with(tok, '울산') THEN '울산광역시'
              WHEN starts_with(tok, '세종') THEN '세종특별자치시'
              WHEN starts_with(tok, '경기') THEN '경기도'
              WHEN starts_with(tok, '강원') THEN CASE WHEN contains(tok, '특별') THEN '강원특별자치도' ELSE '강원도' END
              WHEN starts_with(tok, '충북') THEN '충청북도'
              WHEN starts_with(tok, '충남') THEN '충청남도'
              WHEN starts_with(tok, '전북') THEN CASE WHEN contains(tok, '특별') THEN '전북특별자치도' ELSE '전라북도' END
              WHEN starts_with(tok, '전남') THEN '전라남도'
              WHEN starts_with(tok, '경북') THEN '경상북도'
              WHEN starts_with(tok, '경남') THEN '경상남도'
              WHEN starts_with(tok, '제주') THEN '제주특별자치도'
              ELSE tok END AS region
  FROM e)
"""

PREPARED_PEOPLE_SQL = _PREPARED_PEOPLE + """
SELECT source_path, container, row, gender, birth_year, age_band, region FROM f
"""

REGION_SEX_COUNTS_SQL = _PREPARED_PEOPLE + """
SELECT region AS x, gender AS category, COUNT(*) AS value FROM f GROUP BY 1, 2
"""

SEOUL_AGE_SEX_COUNTS_SQL = _PREPARED_PEOPLE + """
, k AS (SELECT * FROM f WHERE contains(region, '서울'))
SELECT age_band AS x, gender AS category, COUNT(*) AS value, (SELECT COUNT(*) FROM k) AS total
FROM k GROUP BY 1, 2
"""

WORD_CELLS_SQL = f"""
WITH w AS (
  SELECT *, regexp_replace(text, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS t FROM pdf_words)
SELECT substr(sha256(concat_ws('||', source_path, 'pdf_text', CAST(page AS VARCHAR),
                               coalesce(CAST(x0 AS VARCHAR), 'None'), coalesce(CAST(top AS VARCHAR), 'None'), t)),
              1, 16) AS id,
       source_path, 'pdf_text' AS source_type, 'page=' || page AS container, CAST(NULL AS BIGINT) AS row,
       CAST(NULL AS INTEGER) AS col, '' AS header,
       CASE WHEN x0 IS NOT NULL AND top IS NOT NULL THEN [x0, top, x1, bottom] END AS bbox, t AS text
FROM w WHERE t <> ''
"""

ENRICHED_PEOPLE_SQL = f"""
WITH p AS (
  SELECT *, regexp_replace(coalesce(rrn, ''), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS s,
         regexp_replace(phone, '[^0-9]', '', 'g') AS pd, regexp_replace(card, '[^0-9]', '', 'g') AS cd
  FROM person_rows),
d AS (
  SELECT *, CASE WHEN regexp_matches(s, '^[0-9]{{6}}-?[0-9]{{7}}$') THEN replace(s, '-', '') END AS g FROM p),
e AS (
  SELECT *,
         CASE WHEN substr(g, 7, 1) IN ('1', '3') THEN '남' WHEN substr(g, 7, 1) IN ('2', '4') THEN '여' END AS gender,
         CASE WHEN substr(g, 7, 1) IN ('1', '2') THEN 1900 + CAST(substr(g, 1, 2) AS INTEGER)
              WHEN substr(g, 7, 1) IN ('3', '4') THEN 2000 + CAST(substr(g, 1, 2) AS INTEGER) END AS birth_year,
         substr(g, 3, 2) AS birth_month
  FROM d)
SELECT source_path, container, row, gender, birth_year, birth_month, 2025 - birth_year AS age,
       CAST(floor((2025 - birth_year) / 10.0) * 10 AS BIGINT) || 's' AS age_band,
       nullif(regexp_extract(regexp_replace(address, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), '^[^{_WS_CHARS}]+', 0), '')
         AS region_first,
       nullif(regexp_extract(driver_license, '^([0-9]{{2}})-', 1), '') AS dl_region,
       nullif(regexp_extract(email, '@(.+)$', 1), '') AS email_domain,
       nullif(left(pd, 3), '') AS phone_first3, nullif(left(pd, 2), '') AS phone_first2,
       nullif(upper(left(passport, 1)), '') AS passport_head, nullif(left(cd, 4), '') AS card_bin4,
       nullif(left(regexp_replace(name, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), 1), '') AS family_name
FROM e
"""
