"""The person table: one wide row per person, and the attributes derived from it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions import person as P
from sieve.functions.detect import (EMAIL_RE, INTL_PHONE_RE, KR_PHONE_RE, PII_TYPES, classify_pii, digit_count,
                                    lower_header)
from sieve.functions.text import digits_only_ascii, normalize_text, strip_ws
from sieve.operators.components import connected_components
from sieve.operators.rows import keep_where
from sieve.session import cut_lineage

PERSON_KEY = ["source_path", "container", "row"]
PIVOT_FIELDS = ["address", "driver_license", "email", "name", "phone", "rrn"]

# Spreadsheet headers (exact) and the person field each one fills.
HEADER_FIELDS = {
    "주소": "address", "집주소": "address",
    "운전면허번호": "driver_license", "운전면허": "driver_license",
    "Email 주소": "email", "이메일": "email",
    "성명": "name", "이름": "name",
    "연락처": "phone", "전화번호": "phone",
    "주민등록번호": "rrn", "주민번호": "rrn",
}

DEFAULT_AS_OF = "2025-01-01"


def _year(as_of: str | _dt.date) -> int:
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of[:10]).year
    return as_of.year


def header_field(header: Column, mapping: dict[str, str] | None = None) -> Column:
    """Person field of a header by exact match; null when unmapped."""
    m = mapping or HEADER_FIELDS
    table = F.create_map(*[F.lit(x) for kv in m.items() for x in kv])
    return F.try_element_at(table, header)


def pivot_people(masked_findings: DataFrame, mapping: dict[str, str] | None = None,
                 fields: list[str] | None = None) -> DataFrame:
    """One row per (source_path, container, row); each field holds the text of its smallest-col finding."""
    fields = fields or PIVOT_FIELDS
    mapped = (
        masked_findings.where(F.col("source_type") == "xlsx")
        .withColumn("field", header_field(F.col("header"), mapping))
        .where(F.col("field").isNotNull())
    )
    return (
        mapped.groupBy(*PERSON_KEY)
        .pivot("field", fields)
        .agg(F.min_by("text", F.struct("col", "id")))
        .select(*PERSON_KEY, *fields)
    )


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def prepare_people(people: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add gender, birth_year, age_band (lenient rule) and region; unknown labels are ''.

    A missing rrn or address column counts as all null.
    """
    rrn = P.decode_rrn(_col_or_null(people, "rrn"), "lenient")
    birth = rrn["year"].cast("int")
    addr = _col_or_null(people, "address")
    return people.withColumns({
        "gender": F.coalesce(rrn["gender"], F.lit("")),
        "birth_year": birth,
        "age_band": F.coalesce(P.age_band(P.age(birth, _year(as_of)), clamp=True), F.lit("")),
        "region": F.coalesce(P.region(addr), F.lit("")),
    })


def enrich_people(people: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add the strict-rule RRN attributes and the per-field labels used for ad hoc counts.

    Only derivations whose source column exists are added; empty results are null.
    """
    out = {}
    cols = people.columns
    if "rrn" in cols:
        r = P.decode_rrn(F.col("rrn"), "strict")
        out["gender"] = r["gender"]
        out["birth_year"] = r["year"].cast("int")
        out["birth_month"] = r["month"]
        out["age"] = P.age(r["year"], _year(as_of)).cast("int")
        out["age_band"] = P.age_band(P.age(r["year"], _year(as_of)), clamp=False)
    if "address" in cols:
        out["region_first"] = P.first_token(F.col("address"))
    if "driver_license" in cols:
        out["dl_region"] = P.dl_code(F.col("driver_license"))
    if "email" in cols:
        out["email_domain"] = P.email_domain(F.col("email"))
    if "phone" in cols:
        d = digits_only_ascii(F.col("phone"))
        out["phone_first3"] = F.nullif(F.left(d, F.lit(3)), F.lit(""))
        out["phone_first2"] = F.nullif(F.left(d, F.lit(2)), F.lit(""))
    if "passport" in cols:
        out["passport_head"] = F.nullif(F.upper(F.left(F.col("passport"), F.lit(1))), F.lit(""))
    if "card" in cols:
        out["card_bin4"] = F.nullif(F.left(digits_only_ascii(F.col("card")), F.lit(4)), F.lit(""))
    if "name" in cols:
        out["family_name"] = F.nullif(F.left(strip_ws(F.col("name")), F.lit(1)), F.lit(""))
    return people.withColumns(out)


def decode_rrn_table(rrns: DataFrame) -> DataFrame:
    """Each distinct non-null rrn decoded under the four rules side by side."""
    d = rrns.where(F.col("rrn").isNotNull()).select("rrn").distinct()
    cols = {}
    for rule in ("lenient", "strict", "digits", "masked"):
        r = P.decode_rrn(F.col("rrn"), rule)
        cols[f"{rule}_gender"] = r["gender"]
        cols[f"{rule}_year"] = r["year"].cast("int")
        if rule in ("strict", "masked"):
            cols[f"{rule}_month"] = r["month"]
    return d.withColumns(cols)


def dl_region_names(people: DataFrame) -> DataFrame:
    """Each distinct licence number with its code, region name and row count."""
    return (
        people.where(F.col("driver_license").isNotNull())
        .groupBy("driver_license").agg(F.count("*").alias("n"))
        .select("driver_license", P.dl_code(F.col("driver_license")).alias("code"), "n")
        .select("driver_license", "code", P.dl_region_name(F.col("code")).alias("region_name"), "n")
    )


def link_records(cells: DataFrame) -> DataFrame:
    """Find the records (source_path, container, row) that belong to one person.

    Records are linked when they hold the same resident number, phone or email, and
    belong together when a chain of links joins them, however long. Only values that a
    detector types count, not those known by their header alone. Numbers are compared by
    their digits, a phone with the leading 0 for the country code, emails in lower case.
    Returns one row per record with such a value: its key, ``person_id``, the person's
    number of records ``n_records`` and of files ``n_files``.
    """
    spark = cells.sparkSession
    norm = cells.select(*PERSON_KEY, lower_header(F.col("header")).alias("_h"), normalize_text(F.col("text")).alias("_n")).withColumn(
        "_nd", digit_count(F.col("_n")))
    typed = norm.select(*PERSON_KEY, "_n", classify_pii(F.col("_n"), F.col("_h"), F.col("_nd"), F.col("_h")).alias("_t"))
    digits = digits_only_ascii(F.col("_n"))
    value = (F.when(F.col("_t") == "rrn", digits)
             .when(F.col("_t") == "phone", F.regexp_replace(digits, "^(0082|82)", "0"))
             .when(F.col("_t") == "email", F.lower("_n")))
    held = keep_where(typed.select(*PERSON_KEY, "_t", value.alias("_v")), F.col("_v").isNotNull()).select(
        *PERSON_KEY, F.unhex(F.md5(F.concat_ws(":", "_t", "_v"))).alias("value"))
    # Records get short numbers, which hold once they are written; all rounds of linking move only these.
    records = cut_lineage(spark, held.groupBy(*PERSON_KEY).agg(F.collect_set("value").alias("values")).withColumn(
        "record", F.monotonically_increasing_id()), "records")
    values = records.select("record", F.explode("values").alias("value"))
    # Most values occur in one record and link nothing. Written, so that the join can split a very common value.
    shared = cut_lineage(spark, values.groupBy("value").agg(F.min("record").alias("first"), F.max("record").alias("last")).where(
        "first < last").drop("last"), "shared-values")
    links = values.join(shared, "value").select(F.col("record").alias("a"), F.col("first").alias("b"))
    people = connected_components(links).select(F.col("node").alias("record"), F.col("root").alias("person"))
    name = F.concat(F.lit("r"), F.md5(F.to_json(F.struct(*PERSON_KEY)))).alias("person_id")
    placed = cut_lineage(spark, records.drop("values").join(people, "record", "left").drop("record"), "person-records")
    alone = placed.where("person IS NULL").select(*PERSON_KEY, name, F.lit(1).cast("bigint").alias("n_records"),
                                                  F.lit(1).cast("bigint").alias("n_files"))
    linked = placed.where("person IS NOT NULL")
    files = linked.select("person", "source_path", name).groupBy("person", "source_path").agg(
        F.count("*").alias("n"), F.min("person_id").alias("person_id"))
    # Written, so that the join can split a person with very many records.
    sizes = cut_lineage(spark, files.groupBy("person").agg(
        F.min("person_id").alias("person_id"), F.sum("n").alias("n_records"), F.count("*").alias("n_files")), "person-sizes")
    return linked.join(sizes, "person").select(*PERSON_KEY, "person_id", "n_records", "n_files").unionByName(alone)


def breach_notices(findings: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per person whose data was found: where first, how often, which types, and how to reach them.

    ``findings`` has ``pii_type`` and ``text`` with the key of their record; ``linked`` tells
    which records belong to one person (see ``link_records``). A record that it lacks is a
    person of its own. ``email`` and ``phone`` are one address and number found in the
    person's data, null if there is none. Returns also the key of the person's first
    record, ``n_records``, ``n_files`` and the sorted ``pii_types``.
    """
    def found(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("text", pattern, 0), F.lit(""))

    has = [F.max(F.col("pii_type") == t).alias(f"has_{t}") for t in PII_TYPES]
    records = findings.groupBy(*PERSON_KEY).agg(
        *has, F.max(found(EMAIL_RE)).alias("email"), F.max(F.coalesce(found(KR_PHONE_RE), found(INTL_PHONE_RE))).alias("phone"))
    own = F.concat(F.lit("record "), F.to_json(F.struct(*PERSON_KEY)))
    people = records.join(linked.select(*PERSON_KEY, "person_id"), PERSON_KEY, "left").withColumn("person", F.coalesce("person_id", own))
    merged = [F.max(c).alias(c) for c in (*(f"has_{t}" for t in PII_TYPES), "email", "phone")]
    files = people.groupBy("person", "source_path").agg(F.min(F.struct(*PERSON_KEY)).alias("first"), F.count("*").alias("n"), *merged)
    each = files.groupBy("person").agg(F.min("first").alias("first"), F.sum("n").alias("n_records"), F.count("*").alias("n_files"), *merged)
    types = F.array_compact(F.array(*[F.when(F.col(f"has_{t}"), F.lit(t)) for t in sorted(PII_TYPES)]))
    return each.select("first.*", "n_records", "n_files", types.alias("pii_types"), "email", "phone")
