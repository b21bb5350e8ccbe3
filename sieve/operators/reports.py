"""Counts and distributions over findings and person tables.

Every report is a grouped count (partial aggregation before the shuffle);
top-k cuts run on the already-aggregated counts, never on raw rows, so a
hot group cannot pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions import person as P
from sieve.functions.detect import PII_TYPES
from sieve.functions.text import WS, digits_only_ascii, is_blank, strip_ws
from sieve.operators.rows import keep_where

EMPTY_LABEL = "(빈값)"


def sort_counts(counts: DataFrame) -> DataFrame:
    """Counts numbered (``pos``) and sorted in label order: by x, then category when present.

    Labels compare as text, so 100s+ precedes 10s.
    """
    keys = [F.col(k).cast("string").asc_nulls_first() for k in ("x", "category") if k in counts.columns]
    pos = F.row_number().over(Window.orderBy(*keys))
    return counts.select(pos.alias("pos"), *counts.columns).orderBy("pos")


def count_all(df: DataFrame) -> DataFrame:
    """One row ('all', n) even when n is 0."""
    return df.agg(F.count("*").alias("value")).select(F.lit("all").alias("x"), "value")


def value_counts(df: DataFrame, key: str, empty_label: str = EMPTY_LABEL, limit: int | None = None) -> DataFrame:
    """Rows per value of ``key``; null is labelled ``empty_label``.

    With ``limit``, only the ``limit`` largest counts are kept (ties to the
    smaller label), taken per partition before one small merge.
    """
    counts = (df.groupBy(F.coalesce(F.col(key).cast("string"), F.lit(empty_label)).alias("x"))
              .agg(F.count("*").alias("value")))
    if limit is None:
        return counts
    return counts.orderBy(F.col("value").desc(), F.col("x").asc()).limit(limit)


def group_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of observed key combinations as (x[, category], value); nulls kept, unknown keys ignored.

    At most two known keys are accepted; a third is an error rather than silently dropped.
    """
    keys = [k for k in keys if k in df.columns]
    if len(keys) > 2:
        raise ValueError(f"at most two grouping keys, got {keys}")
    if not keys:
        return count_all(df)
    names = ["x", "category"][: len(keys)]
    return df.groupBy(*[F.col(k).cast("string").alias(n) for k, n in zip(keys, names)]).agg(
        F.count("*").alias("value"))


def dense_counts(counts: DataFrame) -> DataFrame:
    """Zero-fill (x, category, value) to every observed x times every observed category.

    The observed categories are a scalar subquery, exploded for each x.
    Rows without a category keep their x but are not counted.
    """
    labels = counts.select(F.array_sort(F.collect_set("category"))).scalar()
    entry = F.when(F.col("category").isNotNull(), F.struct("category", "value"))
    per_x = (counts.groupBy("x", "category").agg(F.sum("value").alias("value"))
             .groupBy("x").agg(F.map_from_entries(F.collect_list(entry)).alias("_values")))
    filled = per_x.withColumn("_labels", labels).select("x", "_values", F.explode("_labels").alias("category"))
    value = F.coalesce(F.try_element_at("_values", F.col("category")), F.lit(0)).cast("bigint")
    return filled.select("x", "category", value.alias("value"))


def crosstab_dense(df: DataFrame, x: str, category: str) -> DataFrame:
    """Dense x by category counts; rows with a null key are dropped."""
    counts = (df.where(F.col(x).isNotNull() & F.col(category).isNotNull())
              .groupBy(F.col(x).cast("string").alias("x"), F.col(category).cast("string").alias("category"))
              .agg(F.count("*").alias("value")))
    return dense_counts(counts)


def with_share(counts: DataFrame) -> DataFrame:
    """Add each row's share of the total value (a scalar subquery, no join)."""
    total = counts.select(F.sum("value")).scalar()
    return counts.withColumn("share", F.try_divide(F.col("value").cast("double"), total.cast("double")))


def chart_series(counts: DataFrame) -> DataFrame:
    """Zero-filled (x, category, value) with each cell's share of the total."""
    return with_share(dense_counts(counts))


def type_counts(findings: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Findings per type, every listed type present (0 when none)."""
    types = types or PII_TYPES
    wide = findings.agg(*[F.count_if(F.col("pii_type") == t).alias(t) for t in types])
    return wide.unpivot([], types, "pii_type", "n").select("pii_type", F.col("n").cast("bigint"))


def top_k(counts: DataFrame, group: list[str], k: int, n: str = "n", label: str = "label") -> DataFrame:
    """Keep ranks 1..k per group by count descending, ties to the smaller label."""
    w = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(label).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def cap_some(counts: DataFrame, capped: list[str], k: int) -> DataFrame:
    """Keep the top ``k`` labels of the ``capped`` statistics and every label of the others.

    Labels of an uncapped statistic are ranked apart, so each is first and no
    task sorts them all; of the others each task keeps its own top ``k``
    before the shuffle.
    """
    apart = F.when(~F.col("stat").isin(capped), F.col("label"))
    w = Window.partitionBy("stat", apart).orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def demographic_report(prepared: DataFrame, region_pattern: str | None = None,
                       keys: tuple[str, ...] = ("age_band", "gender")) -> DataFrame:
    """Counts by age band and sex (or the given keys), optionally within matching regions, with the total."""
    kept = prepared.select(*dict.fromkeys(["region", *keys]))
    if region_pattern:
        kept = keep_where(kept, F.col("region").rlike(region_pattern))
    counts = group_counts(kept, list(keys))
    return counts.withColumn("total", counts.select(F.sum("value")).scalar())


def people_per_group(people: DataFrame, person: list[str], attributes: list[str]) -> DataFrame:
    """How many people share all ``attributes`` with how many others: (group_size, n_groups, n_people).

    Rows equal in ``person`` are one person, with the smallest of their
    attributes; unknown values are equal. Group size 1 holds the people that
    the attributes single out.
    """
    each = people.groupBy(*person).agg(F.min(F.struct(*attributes)).alias("_a"))
    sizes = each.groupBy("_a").agg(F.count("*").alias("group_size"))
    return sizes.groupBy("group_size").agg(F.count("*").alias("n_groups")).withColumn(
        "n_people", F.col("group_size") * F.col("n_groups"))


def pairs_type() -> str:
    return "array<struct<stat:string,label:string>>"


def _stat(name: str, label: Column) -> Column:
    return F.struct(F.lit(name).alias("stat"), label.alias("label"))


def _first_token_raw(c: Column) -> Column:
    return F.nullif(F.regexp_extract(strip_ws(c), f"^[^{WS[1:-1]}]+", 0), F.lit(""))


def finding_labels(masked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The labels (stat, label) that each masked finding counts towards, with the columns ``keep``."""
    t = F.col("_t")
    typ = F.lower(F.col("pii_type"))
    rrn, dl = F.col("_rrn"), F.col("_dl")
    card4 = F.nullif(F.regexp_extract(F.regexp_replace(t, "[ -]", ""), "^([0-9]{4})", 1), F.lit(""))
    head = F.upper(F.left(t, F.lit(1)))
    stats = {
        "name": [_stat("name_family", F.nullif(F.left(t, F.lit(1)), F.lit("")))],
        "phone": [_stat("phone_prefix", F.nullif(F.left(digits_only_ascii(t), F.lit(3)), F.lit("")))],
        "address": [_stat("address_region", _first_token_raw(t))],
        "email": [_stat("email_domain", P.email_domain(t))],
        "rrn": [_stat("rrn_year", rrn["year"].cast("string")), _stat("rrn_month", F.concat(rrn["month"], F.lit("월"))),
                _stat("rrn_sex", rrn["gender"])],
        "passport": [_stat("passport_kind", F.when(head.isin("M", "S"), head).otherwise("OTHER"))],
        "driver_license": [_stat("dl_region", F.concat(dl, F.lit("("), P.dl_region_name(dl), F.lit(")")))],
        "card": [_stat("card_bin4", card4)],
    }
    pairs = F.lit(None).cast(pairs_type())
    for name, labels in stats.items():
        pairs = F.when(typ == name, F.array(*labels)).otherwise(pairs)
    # Blank texts give no pairs; the test sits inside the generator so the masks run once per row.
    trimmed = masked.select(*keep, "pii_type", strip_ws(F.col("text")).alias("_t"))
    # What several labels share is a column, computed once.
    parts = F.struct(*[part.alias(name) for name, part in P.decode_rrn(t, "masked").items()])
    decoded = trimmed.withColumns({"_rrn": F.when(typ == "rrn", parts),
                                   "_dl": F.when(typ == "driver_license", P.dl_code(t))})
    return decoded.select(*keep, F.explode(F.when(t != "", pairs)).alias("p")).select(*keep, "p.stat", "p.label").where(
        F.col("label").isNotNull())


def pii_breakdown(masked: DataFrame, top_n: int = 20) -> DataFrame:
    """Ten label distributions over masked findings (the summary charts' data)."""
    counts = finding_labels(masked).groupBy("stat", "label").agg(F.count("*").alias("n"))
    capped = ["name_family", "phone_prefix", "address_region", "email_domain", "dl_region", "card_bin4"]
    return cap_some(counts, capped, top_n)


def pii_breakdown_by_file(masked: DataFrame) -> DataFrame:
    """The same ten distributions for each file, with every label."""
    return finding_labels(masked, ("source_path",)).groupBy("source_path", "stat", "label").agg(F.count("*").alias("n"))


def profile_people(people: DataFrame, top_n: int = 10) -> DataFrame:
    """Seven distributions over the person table; blank values are skipped."""
    def val(name: str) -> Column:
        c = F.col(name) if name in people.columns else F.lit(None).cast("string")
        return F.when(~is_blank(c), c)

    email, phone, rrn_v, dl, name, addr = (val(c) for c in
                                           ("email", "phone", "rrn", "driver_license", "name", "address"))
    rrn = P.decode_rrn(rrn_v, "digits")
    last4 = F.regexp_extract(digits_only_ascii(phone), "([0-9]{4})$", 1)
    pairs = F.array(
        _stat("email_domain_top10", F.nullif(F.regexp_extract(email, "([^@]*)$", 1), F.lit(""))),
        _stat("phone_last_4_counts", F.nullif(last4, F.lit(""))),
        _stat("rrn_gender_counts", rrn["gender"]),
        _stat("rrn_full_birth_year_counts", F.when(rrn["gender"].isNotNull(), rrn["year"].cast("string"))),
        _stat("dl_prefix_counts", F.nullif(F.left(F.regexp_replace(dl, "[^0-9A-Za-z]", ""), F.lit(2)), F.lit(""))),
        _stat("family_name_top10", F.nullif(F.left(F.regexp_replace(name, r"\*", ""), F.lit(1)), F.lit(""))),
        _stat("address_region_top10", _first_token_raw(F.regexp_replace(addr, r"\*", ""))),
    )
    labelled = people.select(F.explode(F.filter(pairs, lambda p: p["label"].isNotNull())).alias("p")).select(
        "p.stat", "p.label")
    counts = labelled.groupBy("stat", "label").agg(F.count("*").alias("n"))
    capped = ["email_domain_top10", "family_name_top10", "address_region_top10"]
    return cap_some(counts, capped, top_n)


def exposure_by_file(findings: DataFrame) -> DataFrame:
    """Per (file, type): findings and distinct normalised values."""
    return findings.groupBy("source_path", "pii_type").agg(
        F.count("*").alias("n_findings"), F.count_distinct("text").alias("n_values"))


def approx_distinct_values(findings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised values per type (HyperLogLog++)."""
    return findings.groupBy("pii_type").agg(
        F.approx_count_distinct("text", rsd).cast("double").alias("approx_distinct"))


def column_profile(cells: DataFrame, findings: DataFrame) -> DataFrame:
    """Per sheet column: distinct cell locations, findings, share and main type."""
    key = ["source_path", "container", "header"]
    n_cells = cells.select(*key, "row", "col").distinct().groupBy(*key).agg(F.count("*").alias("n_cells"))
    per_type = findings.groupBy(*key, "pii_type").agg(F.count("*").alias("n"))
    main = per_type.groupBy(*key).agg(
        F.sum("n").alias("n_findings"),
        F.min_by("pii_type", F.struct((-F.col("n")).alias("neg_n"), F.col("pii_type"))).alias("main_type"),
    )
    out = n_cells.join(main, key, "left")
    nf = F.coalesce(F.col("n_findings"), F.lit(0)).cast("bigint")
    return out.select(*key, "n_cells", nf.alias("n_findings"),
                      F.try_divide(nf.cast("double"), F.col("n_cells").cast("double")).alias("share"),
                      "main_type")


def mask_uniqueness(masked: DataFrame) -> DataFrame:
    """Per type: distinct masked values, and how many of them come from exactly one original value.

    ``masked`` holds ``text`` (the detected value) and ``masked_text``. A
    masked value with a single source still points at one person's value,
    so the share of such values measures what the partial masks leave
    exposed. Counting distinct sources is a two-level aggregation (by value,
    then by masked value), so a masked value shared by millions of rows is
    pre-aggregated before it is shuffled.
    """
    per_value = masked.groupBy("pii_type", "masked_text").agg(F.count_distinct("text").alias("n_sources"))
    return (
        per_value.groupBy("pii_type")
        .agg(F.count("*").alias("n_masked_values"), F.count_if(F.col("n_sources") == 1).alias("n_single_source"))
        .withColumn("share_single_source", F.col("n_single_source") / F.col("n_masked_values"))
    )
