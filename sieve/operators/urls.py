"""Labelled URL corpus, blocklist and host lookups as DataFrame operators.

All URL comparisons are exact (case, spaces and trailing slashes matter),
which is how the blocklist answers a request.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import url as U
from sieve.functions.text import strip_ws
from sieve.operators.rows import keep_where
from sieve.session import exists

BLOCKLIST_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

AS_OF_UTC = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
LIST_ORDER = {"benign": 0, "phishing": 1}


def _list_rank(list_name: Column) -> Column:
    """File order of the two training lists: benign before phishing, anything else last."""
    out = F.lit(len(LIST_ORDER))
    for name, rank in sorted(LIST_ORDER.items(), key=lambda kv: -kv[1]):
        out = F.when(list_name == name, F.lit(rank)).otherwise(out)
    return out


def merge_url_corpus(corpus: DataFrame) -> DataFrame:
    """One row per exact url; the first row in file order (benign list first, then line) wins.

    A partial-then-final hash aggregation on url: a URL repeated many times
    collapses map-side before the shuffle.
    """
    order = F.struct(_list_rank(F.col("list_name")).alias("r"), F.col("line_id"))
    kept = F.struct(F.col("label"), F.col("list_name"))
    return (
        corpus.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min_by(kept, order).alias("k"), F.count("*").alias("n_rows"))
        .select("url", F.col("k.label").cast("int").alias("label"), F.col("k.list_name").alias("list_name"),
                "n_rows")
    )


def corpus_label_conflicts(corpus: DataFrame) -> DataFrame:
    """URLs present in both lists or with both labels, with the label the merge keeps."""
    order = F.struct(_list_rank(F.col("list_name")).alias("r"), F.col("line_id"))
    per_url = (
        corpus.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count_if(F.col("list_name") == "benign").alias("n_benign"),
             F.count_if(F.col("list_name") == "phishing").alias("n_phishing"),
             F.sort_array(F.collect_set(F.col("label").cast("int"))).alias("labels"),
             F.min_by(F.col("label").cast("int"), order).alias("kept_label"))
    )
    return per_url.where(((F.col("n_benign") > 0) & (F.col("n_phishing") > 0)) | (F.size("labels") > 1))


def seeded_hash(c: Column) -> Column:
    """A 64-bit hash seeded with 42 (Spark's xxhash64 seed): stable across runs and scales."""
    return F.xxhash64(c)


def train_test_split(merged: DataFrame, test_share: float = 0.2, key: str = "url") -> DataFrame:
    """Tag each row 'train' or 'test' by a seeded hash of its key alone."""
    buckets = 10_000
    bucket = F.pmod(seeded_hash(F.col(key)), F.lit(buckets))
    return merged.withColumn(
        "split", F.when(bucket < int(round(test_share * buckets)), F.lit("test")).otherwise(F.lit("train")))


def balance_classes(merged: DataFrame, key: str = "url") -> DataFrame:
    """All label-1 rows and as many label-0 rows as there are label-1 rows (fewer if short).

    The label-0 rows kept are those with the smallest (seeded hash, key). The
    cut is found without a global sort: hashes are counted per bucket of
    their top 16 bits, the bucket where the running count reaches the
    target is found on that small histogram, and only that one bucket is
    ranked. Every step is a grouped aggregation or a join on a bucket id.
    """
    h = seeded_hash(F.col(key))
    neg = merged.where(F.col("label") == 0).withColumn("_h", h).withColumn("_b", F.shiftright("_h", 48))
    n_pos = merged.where(F.col("label") == 1).select(F.count("*")).scalar()
    hist = neg.groupBy("_b").agg(F.count("*").alias("_n"))
    # The histogram has at most 65,536 rows, so one ordered window over it is cheap.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cut = cum.where(F.col("_before") < n_pos).select("_b", "_before", "_n")
    chosen = neg.join(cut, "_b")
    full = chosen.where(F.col("_before") + F.col("_n") <= n_pos)
    edge = chosen.where(F.col("_before") + F.col("_n") > n_pos)
    w = Window.partitionBy("_b").orderBy("_h", key)
    edge_kept = edge.withColumn("_r", F.row_number().over(w)).where(F.col("_before") + F.col("_r") <= n_pos)
    negatives = full.select(key, "label").unionByName(edge_kept.select(key, "label"))
    return merged.where(F.col("label") == 1).select(key, "label").unionByName(negatives).select(
        key, F.col("label").cast("int").alias("label"))


# ---- blocklist ------------------------------------------------------------

def read_blocklist(spark: SparkSession, *paths: str) -> DataFrame:
    """The union of the blocklist tables that exist among ``paths``; none gives an empty table.

    A path ending in ``.csv`` is a one-column list with a header line (``url``),
    read as text; anything else is a Parquet table with ``url`` and ``listed_at``.
    """
    found = [p for p in paths if p and exists(spark, p)]
    if not found:
        return spark.createDataFrame([], BLOCKLIST_SCHEMA)
    out = None
    for p in found:
        if p.lower().rstrip("/").endswith(".csv"):
            df = (spark.read.schema("url string").option("header", True)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(p)
                  .where(F.col("url").isNotNull())
                  .select("url", F.lit(None).cast("timestamp").alias("listed_at")))
        else:
            df = spark.read.parquet(p).select(F.col("url").cast("string"), F.col("listed_at").cast("timestamp"))
        out = df if out is None else out.unionByName(df)
    return out


def load_blocklist(blocklist: DataFrame) -> DataFrame:
    """Each distinct listed url with how often and when it was first listed."""
    return blocklist.groupBy("url").agg(F.count("*").alias("n_listed"),
                                        F.min("listed_at").alias("first_listed_at"))


def listed_urls(blocklist: DataFrame) -> DataFrame:
    """Distinct blocklist urls with a marker column, ready for a left equi-join."""
    return blocklist.where(F.col("url").isNotNull()).select("url").distinct().withColumn("_listed", F.lit(True))


def entries_asked_for(blocklist: DataFrame, checks: DataFrame) -> DataFrame:
    """The blocklist rows whose url is one of ``checks``, to screen a few checks against a long list.

    The urls of the checks are held in memory, dealt over the tasks, while the list passes by. So the list
    is neither sorted nor grouped.
    """
    return blocklist.join(checks.select("url").distinct().hint("shuffle_hash"), "url", "left_semi")


def distinct_checks(checks: DataFrame) -> DataFrame:
    """One row per check_id; rows sharing a check_id are redeliveries of one request."""
    return checks.dropDuplicates(["check_id"])


def mark_listed(checks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``checks`` with ``listed`` true when the url is exactly a listed url."""
    joined = checks.join(listed_urls(blocklist), "url", "left")
    return joined.withColumn("listed", F.coalesce(F.col("_listed"), F.lit(False))).drop("_listed")


def blocklist_match(checks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Each check with ``listed`` true when its url is exactly a listed url."""
    return mark_listed(checks, blocklist).select("check_id", "url", "listed")


def blocklist_coverage(checks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per listed url: ``n_exact`` checks of exactly it, and ``n_near`` unlisted checks that only dress it up.

    A near check equals the entry once the white space around it, a leading
    http:// or https:// and the slashes at its end are gone. An entry of which
    nothing is left has none. Checks are counted per url before each join.
    """
    def bare(url: Column) -> Column:
        return F.nullif(F.regexp_replace(F.regexp_replace(strip_ws(url), "^https?://", ""), "/+$", ""), F.lit(""))

    asked = checks.where(F.col("url").isNotNull()).groupBy("url").agg(F.count("*").alias("n"))
    urls = listed_urls(blocklist).select("url")
    exact = urls.join(asked.withColumnRenamed("n", "n_exact"), "url", "left").withColumn("_bare", bare(F.col("url")))
    unlisted = asked.join(urls, "url", "left_anti")
    near = keep_where(unlisted.select(bare(F.col("url")).alias("_bare"), "n"), F.col("_bare").isNotNull())
    near = near.groupBy("_bare").agg(F.sum("n").alias("n_near"))
    return exact.join(near, "_bare", "left").select(
        "url", F.coalesce("n_exact", F.lit(0)).alias("n_exact"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def host_reputation(merged: DataFrame, checks: DataFrame, blocklist: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per host: benign and phishing urls, blocklist entries, checks, domain age and SOA TTL.

    All urls are counted in one grouping by host; urls without a host are left out.
    """
    none = F.lit(0)

    def part(df: DataFrame, benign: Column = none, phishing: Column = none, listed: Column = none,
             checked: Column = none) -> DataFrame:
        return df.select("url", benign.alias("n_benign"), phishing.alias("n_phishing"), listed.alias("n_listed"),
                         checked.alias("n_checks"))

    label = F.col("label")
    seen = (part(merged, benign=(label == 0).cast("int"), phishing=(label == 1).cast("int"))
            .unionByName(part(listed_urls(blocklist), listed=F.lit(1)))
            .unionByName(part(checks, checked=F.lit(1))))
    hosted = keep_where(U.with_host(seen, "url"), F.col("host") != "")
    totals = hosted.groupBy("host").agg(*[F.coalesce(F.sum(c), none).cast("bigint").alias(c) for c in
                                          ("n_benign", "n_phishing", "n_listed", "n_checks")])
    return host_features(totals, snapshot)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_blocklist_hits(checks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per UTC day of checked_at: checks, blocklist hits and their share."""
    m = mark_listed(checks, blocklist)
    return (
        m.groupBy(utc_day(F.col("checked_at")).alias("day"))
        .agg(F.count("*").alias("n_checks"), F.count_if("listed").alias("n_listed"))
        .withColumn("share", F.col("n_listed") / F.col("n_checks"))
    )


def delay_seconds(checks: DataFrame) -> Column:
    """Seconds from asking to arrival, with microseconds as a fraction."""
    return (F.unix_micros("received_at") - F.unix_micros("checked_at")) / F.lit(1_000_000.0)


def late_checks(checks: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Per UTC day of checked_at: checks that arrived more than ``threshold_s`` late."""
    d = delay_seconds(checks)
    return (
        checks.where(d > threshold_s)
        .groupBy(utc_day(F.col("checked_at")).alias("day"))
        .agg(F.count("*").alias("n_late"), F.max(F.floor(d)).cast("bigint").alias("max_delay_s"))
    )


def lateness_quantiles(checks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: exact count and approximate median and 99th percentile of delay."""
    q = F.percentile_approx(delay_seconds(checks), [0.5, 0.99], accuracy)
    return (
        checks.groupBy(utc_day(F.col("checked_at")).alias("day"))
        .agg(F.count("*").alias("n_checks"), q.alias("q"))
        .select("day", "n_checks", F.col("q")[0].cast("double").alias("p50"),
                F.col("q")[1].cast("double").alias("p99"))
    )


def top_hosts(checks: DataFrame, k: int = 20) -> DataFrame:
    """The k hosts with most checks (ties to the smaller host), with distinct URLs per host.

    The cut uses ``orderBy(...).limit(k)``: each partition keeps its own top k
    before one small merge, so no task sees all hosts.
    """
    hosts = U.with_host(checks.select("url"), "url")
    counts = (
        hosts.where(F.col("host").isNotNull() & (F.col("host") != ""))
        .groupBy("host").agg(F.count("*").alias("n_checks"), F.count_distinct("url").alias("n_urls"))
    )
    top = counts.orderBy(F.col("n_checks").desc(), F.col("host").asc()).limit(k)
    w = Window.orderBy(F.col("n_checks").desc(), F.col("host").asc())
    return top.withColumn("rank", F.row_number().over(w))


def host_features(hosts: DataFrame, snapshot: DataFrame, as_of: _dt.datetime = AS_OF_UTC) -> DataFrame:
    """``hosts`` with the domain age in whole days at ``as_of`` (UTC) and the SOA TTL; -1 when unknown.

    The first date in the snapshot's list counts. The snapshot join is a
    plain equi-join; the planner broadcasts it when its size allows.
    """
    as_of_us = F.lit(int(as_of.timestamp()) * 1_000_000)
    snap = snapshot.select(
        "host",
        F.try_element_at(F.col("creation_dates"), F.lit(1)).alias("_first"),
        F.col("soa_ttl"),
    )
    j = hosts.join(snap, "host", "left")
    days = F.floor((as_of_us - F.unix_micros(F.col("_first"))) / F.lit(86_400_000_000)).cast("int")
    return j.select(
        *hosts.columns,
        F.coalesce(days, F.lit(-1)).alias("domain_created_days"),
        F.coalesce(F.col("soa_ttl").cast("int"), F.lit(-1)).alias("soa_default_ttl"),
    )
