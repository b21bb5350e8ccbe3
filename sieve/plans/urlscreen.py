"""Phishing-URL jobs over the labelled corpus, the request log and the blocklist.

Each job takes a Spark session and the folder holding ``url_corpus``,
``url_checks``, ``blocklist`` and ``host_snapshot`` and returns a DataFrame.
Jobs that need the served model share one fit per session and input folder,
so the 200-tree model is trained once however many reports use it.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import url as U
from sieve.operators import calibration as CB
from sieve.operators import lookalikes as LK
from sieve.operators import model as ML
from sieve.operators import screening as S
from sieve.operators import summaries as SM
from sieve.operators import urls as UR
from sieve.operators.rows import keep_where
from sieve.session import cut_lineage, load, new_path


def _table(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled URL lists as read."""
    return load(spark, data_dir, "url_corpus")


def checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URL checks (one row per check_id)."""
    return UR.distinct_checks(load(spark, data_dir, "url_checks"))


def blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocklist table as read."""
    return UR.read_blocklist(spark, _table(data_dir, "blocklist"))


def merged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per distinct URL."""
    return UR.merge_url_corpus(corpus(spark, data_dir))


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus tagged train or test."""
    return UR.train_test_split(merged_corpus(spark, data_dir))


def with_host_features(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` with domain_created_days and soa_default_ttl of each url's host (-1 when unknown).

    URLs without a host look up a key of their own that no host has, so they
    do not meet in one task.
    """
    hosted = U.with_host(rows, "url")
    no_host = F.concat(F.lit("no host: "), F.coalesce("url", F.lit("")))
    keyed = hosted.withColumn("host", F.coalesce(F.nullif("host", F.lit("")), no_host))
    return UR.host_features(keyed, load(spark, data_dir, "host_snapshot")).drop("host")


def _training_rows(spark: SparkSession, data_dir: str, preset: ML.Preset) -> DataFrame:
    """Train/test rows for a preset, with host features when the preset uses them."""
    rows = split_corpus(spark, data_dir)
    if preset.host_features:
        rows = with_host_features(spark, data_dir, rows)
    return rows


def fitted(spark: SparkSession, data_dir: str, preset: ML.Preset = ML.SERVED) -> PipelineModel:
    """The preset's model, trained on the train split of the merged corpus (once per session)."""
    normalize = preset.scaled

    def make():
        train = _training_rows(spark, data_dir, preset).where(F.col("split") == "train")
        return ML.fit(spark, train, preset, normalize=normalize)

    inputs = ["url_corpus"] + (["host_snapshot"] if preset.host_features else [])
    return ML.cached_fit(spark, (preset, data_dir, *(last_written(spark, data_dir, t) for t in inputs)), make)


def last_written(spark: SparkSession, data_dir: str, name: str) -> str:
    """When the newest file of a table was written, so that new data gets a new model."""
    return str(load(spark, data_dir, name).agg(F.max("_metadata.file_modification_time")).first()[0])


def _holdout(spark: SparkSession, data_dir: str, preset: ML.Preset) -> DataFrame:
    """The preset's scores on the test rows whose URL parses."""
    model = fitted(spark, data_dir, preset)
    test = _training_rows(spark, data_dir, preset).where(F.col("split") == "test")
    scored = ML.score(model, test, normalize=preset.scaled)
    # URLs that do not parse were left out of training and are left out here.
    return keep_where(scored, F.col("probability").isNotNull()).select(
        "url", F.col("label").cast("int").alias("label"), "probability", "prediction")


# ---- corpus --------------------------------------------------------------

def url_parts(spark, data_dir):
    """Scheme, host and path of each distinct corpus URL, split as urlparse splits it."""
    urls = corpus(spark, data_dir).where(F.col("url").isNotNull()).select("url").distinct()
    parsed = U.with_url_parts(urls, "url", "_p_")
    return parsed.select("url", F.col("_p_scheme").alias("scheme"), F.col("_p_host").alias("host"),
                         F.col("_p_path").alias("path"), F.col("_p_valid").alias("valid"))


def url_features_raw(spark, data_dir):
    """The seven raw lexical features of each distinct corpus URL as written."""
    urls = corpus(spark, data_dir).where(F.col("url").isNotNull()).select("url").distinct()
    return U.with_features(urls, "url", scaled=False).select("url", *U.FEATURES)


def url_features_scaled(spark, data_dir):
    """The seven scaled features of each distinct corpus URL in training form."""
    urls = corpus(spark, data_dir).select("url").distinct()
    norm = urls.withColumn("norm_url", F.expr(U.normalize_url_sql("coalesce(`url`, '')")))
    return U.with_features(norm, "norm_url", scaled=True).select("url", "norm_url", *U.FEATURES)


def host_features(spark, data_dir):
    """Domain age and SOA TTL of each checked host, from the captured snapshot."""
    hosts = U.with_host(checks(spark, data_dir).select("url"), "url").select("host").where(
        F.col("host").isNotNull() & (F.col("host") != "")).distinct()
    return UR.host_features(hosts, load(spark, data_dir, "host_snapshot"))


def merge_url_corpus(spark, data_dir):
    """The two lists merged into one row per URL, benign winning conflicts."""
    return merged_corpus(spark, data_dir)


def corpus_label_conflicts(spark, data_dir):
    """URLs listed in both lists or with both labels."""
    return UR.corpus_label_conflicts(corpus(spark, data_dir))


def balance_classes(spark, data_dir):
    """Every phishing URL and as many benign ones, chosen by seeded hash."""
    return UR.balance_classes(cut_lineage(spark, merged_corpus(spark, data_dir), "merged-corpus"))


def train_test_split(spark, data_dir):
    """Each merged URL tagged train or test by a seeded hash of the URL."""
    return split_corpus(spark, data_dir).select("url", "label", "split")


# ---- models --------------------------------------------------------------

def train_url_model(spark, data_dir):
    """Hold-out scores of the served model.

    The fitted pipeline (feature stage included) is saved, and its hold-out
    report (accuracy, per-class precision, recall, F1) is written beside it.
    """
    path = ML.save(spark, fitted(spark, data_dir), "served")
    holdout = cut_lineage(spark, _holdout(spark, data_dir, ML.SERVED), "served-holdout")
    ML.classification_report(holdout).write.mode("errorifexists").parquet(path + "-report")
    return holdout


def train_url_model_whois_dns(spark, data_dir):
    """Hold-out scores of the preset with domain age and SOA TTL; the model is saved."""
    ML.save(spark, fitted(spark, data_dir, ML.WHOIS_DNS), "whois-dns")
    return _holdout(spark, data_dir, ML.WHOIS_DNS)


def train_url_model_dns_weighted(spark, data_dir):
    """Hold-out scores of the SOA TTL preset with weighted positives; the model is saved."""
    ML.save(spark, fitted(spark, data_dir, ML.DNS_WEIGHTED), "dns-weighted")
    return _holdout(spark, data_dir, ML.DNS_WEIGHTED)


def train_url_model_notebook(spark, data_dir):
    """Hold-out scores of the deeper preset with an https flag; the model is saved."""
    ML.save(spark, fitted(spark, data_dir, ML.NOTEBOOK), "notebook")
    return _holdout(spark, data_dir, ML.NOTEBOOK)


def evaluate_url_model(spark, data_dir):
    """Accuracy and per-class precision, recall, F1 and support of the served model."""
    return ML.classification_report(_holdout(spark, data_dir, ML.SERVED))


def compare_presets(spark: SparkSession, data_dir: str, presets: dict[str, ML.Preset]) -> DataFrame:
    """The presets' quality on the hold-out URLs that all of them can score."""
    scores = [_holdout(spark, data_dir, preset).select("url", "label", F.lit(name).alias("preset"), "probability")
              for name, preset in presets.items()]
    return ML.compare(reduce(DataFrame.unionByName, scores), list(presets))


def compare_url_models(spark, data_dir):
    """The four model presets side by side on the same hold-out URLs, to choose the one to serve."""
    return compare_presets(spark, data_dir, {"served": ML.SERVED, "whois_dns": ML.WHOIS_DNS,
                                             "dns_weighted": ML.DNS_WEIGHTED, "notebook": ML.NOTEBOOK})


def calibrate(spark: SparkSession, data_dir: str, preset: ML.Preset = ML.SERVED) -> tuple[PipelineModel, DataFrame]:
    """The preset's model followed by its calibration, and the hold-out rows with their ``part`` and ``calibrated``."""
    holdout = cut_lineage(spark, _holdout(spark, data_dir, preset).withColumn("part", CB.calibration_part(F.col("url"))), "holdout")
    model = CB.with_calibration(fitted(spark, data_dir, preset), CB.fit_calibration(holdout.where(F.col("part") == "fit")))
    model_url = F.expr(U.normalize_url_sql("`url`")) if preset.scaled else F.col("url")
    rows = holdout.select("url", "label", "part").withColumn("model_url", model_url)
    if preset.host_features:
        rows = with_host_features(spark, data_dir, rows)
    return model, model.transform(rows).select(
        "url", "label", "part", vector_to_array(F.col("probability"))[1].alias("probability"), "calibrated")


def calibrated_url_scores(spark, data_dir):
    """Hold-out URLs with the served model's score and the probability of phishing that it stands for.

    The curve from one to the other is learned from half of the hold-out URLs (part
    'fit'). It is saved with the model, as one pipeline that puts out both.
    """
    model, scores = calibrate(spark, data_dir)
    ML.save(spark, model, "served-calibrated")
    return scores


def cross_scores(spark: SparkSession, data_dir: str, preset: ML.Preset, folds: int = 3) -> DataFrame:
    """Every merged URL that parses, scored by a model that was trained without it.

    URLs are dealt to ``folds`` parts by a seeded hash; each part is scored by a model trained on the others.
    The features of a URL are computed once for all models. The models are trained at the same time, as the
    small jobs of one leave most of a cluster idle.
    """
    fold = F.pmod(UR.seeded_hash(F.concat("url", F.lit("#fold"))), F.lit(folds))
    urls = merged_corpus(spark, data_dir).select("url", "label", fold.alias("fold"))
    rows = cut_lineage(spark, ML.with_features(urls, preset, normalize=preset.scaled), "folds")

    def held_out(i: int) -> DataFrame:
        model = ML.fit(spark, rows.where(F.col("fold") != i), preset, normalize=preset.scaled)
        return ML.score_features(spark, model, rows.where(F.col("fold") == i), preset)

    with ThreadPool(folds) as pool:
        scored = pool.map(inheritable_thread_target(spark)(held_out), range(folds))
    return reduce(DataFrame.unionByName, scored).select("url", "label", "probability", "prediction")


def find_mislabelled_urls(spark, data_dir):
    """Corpus URLs with what a model that never saw them says, and whether that contradicts their label."""
    return cross_scores(spark, data_dir, ML.SERVED).select(
        "url", "label", "probability", (F.col("label") != F.col("prediction")).alias("suspect"))


def feature_importances(spark, data_dir):
    """One importance per feature of the served model."""
    return ML.importances(spark, fitted(spark, data_dir), ML.SERVED)


def score_urls(spark, data_dir):
    """Each distinct checked URL scored by the served model in serving form."""
    urls = checks(spark, data_dir).select("url").distinct()
    return ML.score(fitted(spark, data_dir), urls, normalize=False).select("url", "probability", "prediction")


def save_load_model(spark, data_dir):
    """Scores of the served model and of a saved-and-loaded copy, side by side."""
    model = fitted(spark, data_dir)
    loaded = ML.load(ML.save(spark, model, "served"))
    urls = U.with_url_parts(checks(spark, data_dir).select("url").distinct(), "url", "_v_").where(
        F.col("_v_valid")).select("url")
    a = ML.score(model, urls).select("url", F.col("probability").alias("p_saved"))
    b = ML.score(loaded, urls).select("url", F.col("probability").alias("p_loaded"))
    return a.join(b, "url").withColumn("same", F.col("p_saved") == F.col("p_loaded"))


# ---- blocklist and screening ---------------------------------------------

def model_positive_rate_by_day(spark, data_dir, preset: ML.Preset = ML.SERVED):
    """Per UTC day of checked_at: unlisted parseable checks the model scored, and the share it flagged.

    A sudden change in the share is the first sign that the traffic no
    longer looks like the corpus the model was trained on.
    """
    marked = UR.mark_listed(checks(spark, data_dir), blocklist(spark, data_dir)).where(~F.col("listed"))
    scored = keep_where(ML.score(fitted(spark, data_dir, preset), marked), F.col("probability").isNotNull())
    return (
        scored.groupBy(UR.utc_day(F.col("checked_at")).alias("day"))
        .agg(F.count("*").alias("n_scored"), F.count_if(F.col("prediction") == 1).alias("n_positive"))
        .withColumn("share_positive", F.col("n_positive") / F.col("n_scored"))
    )


def load_blocklist(spark, data_dir):
    """Each listed URL with how often and when it was first listed."""
    return UR.load_blocklist(blocklist(spark, data_dir))


def blocklist_match(spark, data_dir):
    """Each check marked listed when its URL is exactly a listed URL."""
    return UR.blocklist_match(checks(spark, data_dir), blocklist(spark, data_dir))


def blocklist_coverage(spark, data_dir):
    """Per listed URL: checks it answers, and unlisted checks that differ from it only trivially."""
    return UR.blocklist_coverage(checks(spark, data_dir), blocklist(spark, data_dir))


def host_reputation(spark, data_dir):
    """Per host: labelled URLs, blocklist entries, checks and domain facts."""
    return UR.host_reputation(merged_corpus(spark, data_dir), checks(spark, data_dir), blocklist(spark, data_dir),
                              load(spark, data_dir, "host_snapshot"))


def daily_blocklist_hits(spark, data_dir):
    """Per day: checks, blocklist hits and their share."""
    return UR.daily_blocklist_hits(checks(spark, data_dir), blocklist(spark, data_dir))


def top_checked_hosts(spark, data_dir):
    """The twenty hosts with most checks."""
    return UR.top_hosts(checks(spark, data_dir), 20)


def lookalike_hosts(spark, data_dir):
    """Checked hosts that are one typing error away from a known benign host, with how often they were checked."""
    hosts = U.with_host(checks(spark, data_dir).select("url"), "url")
    checked = hosts.groupBy("host").agg(F.count("*").alias("n_checks"))
    known = U.with_host(merged_corpus(spark, data_dir).where(F.col("label") == 0).select("url"), "url").select("host")
    return LK.lookalike_hosts(checked, known).select("host", "benign_host", "n_checks")


def host_sketches_by_day(spark, data_dir):
    """Per day with checks: checks, distinct hosts and URLs, and delays of the seven days that end with it.

    The checks are read once, to store a summary for each day; the reports merge summaries.
    """
    stored = new_path(spark, "check-summaries")
    SM.store_summaries(checks(spark, data_dir), stored)
    return SM.trailing_days(SM.read_summaries(spark, stored), 7)


def late_url_checks(spark, data_dir):
    """Per day: checks that arrived more than an hour late, and the longest delay."""
    return UR.late_checks(checks(spark, data_dir))


def lateness_quantiles_approx(spark, data_dir):
    """Per day: approximate median and 99th percentile of arrival delay."""
    return UR.lateness_quantiles(checks(spark, data_dir))


def blocklist_store(spark: SparkSession, data_dir: str, additions: str | None = None) -> S.BlocklistStore:
    """The input blocklist plus the additions in a lasting folder, or in a fresh one for this run."""
    return S.BlocklistStore(spark, [_table(data_dir, "blocklist")], additions or new_path(spark, "blocklist-additions"))


def screen_batch(spark: SparkSession, data_dir: str, store: S.BlocklistStore,
                 preset: ML.Preset = ML.SERVED) -> DataFrame:
    """Screen every distinct check, save the verdicts, and append new model positives to ``store``."""
    listed = store.read()
    result = cut_lineage(spark, S.screen(checks(spark, data_dir), listed, fitted(spark, data_dir, preset)),
                         "screened")
    store.append(S.new_positives(result), part=uuid.uuid4().hex)
    return result


def screen_url_batch(spark, data_dir):
    """Every check screened against the blocklist, then the model; new positives appended."""
    return screen_batch(spark, data_dir, blocklist_store(spark, data_dir))


def grow_blocklist(spark, data_dir):
    """The model-positive URLs a screening run adds to the blocklist."""
    store = blocklist_store(spark, data_dir)
    screen_batch(spark, data_dir, store)
    return spark.read.parquet(store.additions).select("url")


def replay(spark: SparkSession, data_dir: str, store: S.BlocklistStore, period: Column,
           preset: ML.Preset = ML.SERVED, writer: str = "replay") -> DataFrame:
    """Screen the checks one ``period`` (a date) after the other; what each adds to ``store`` counts for later ones.

    The distinct checks are first written once, partitioned by period, so each
    run reads only its own partition. Per period, the screened rows and then
    the additions are written before the next one starts; a rerun overwrites
    its own output and never doubles it. Returns the screened rows with ``period``.
    """
    base = cut_lineage(spark, checks(spark, data_dir).withColumn("period", period), "replay-checks", partition_by=["period"])
    model = fitted(spark, data_dir, preset)
    screened_dir = new_path(spark, "replay-screened")
    for row in base.select("period").distinct().orderBy("period").collect():
        part = row["period"].isoformat()
        own = base.where(F.col("period") == F.lit(row["period"])).drop("period")
        listed = UR.entries_asked_for(store.read(before=part, writer=writer), own)
        out = os.path.join(screened_dir, f"period={part}")
        S.screen(own, listed, model).write.mode("overwrite").parquet(out)
        store.append(S.new_positives(spark.read.parquet(out)), part=part, writer=writer)
    return spark.read.schema(
        "check_id bigint, url string, verdict string, source string, probability double, period date").parquet(screened_dir)


def replay_daily(spark: SparkSession, data_dir: str, store: S.BlocklistStore,
                 preset: ML.Preset = ML.SERVED) -> DataFrame:
    """Replay the checks one UTC day at a time; each day's model positives join the list for later days."""
    screened = replay(spark, data_dir, store, UR.utc_day(F.col("checked_at")), preset)
    stats = screened.groupBy(F.col("period").alias("day")).agg(
        F.count("*").alias("n_checks"),
        F.count_if(F.col("source") == "blocklist").alias("n_list_hits"),
        F.count_if((F.col("source") == "model") & (F.col("verdict") == "malicious")).alias("n_model_positive"),
    )
    added = store.added("replay").groupBy(F.col("part").cast("date").alias("day")).agg(F.count("*").alias("n_added"))
    return stats.join(added, "day", "left").select(
        "day", "n_checks", "n_list_hits", "n_model_positive",
        F.coalesce(F.col("n_added"), F.lit(0)).cast("bigint").alias("n_added"))


def weekly_runs(spark: SparkSession, data_dir: str, store: S.BlocklistStore, preset: ML.Preset = ML.SERVED) -> DataFrame:
    """Screen the checks in one run for each UTC week of their arrival, all on one lasting blocklist.

    One row per listed url after the last run: ``added_week``, the Monday of the run that
    added it (null for the given list), and ``n_answered``, the checks that the entry answered.
    """
    week = F.trunc(UR.utc_day(F.col("received_at")), "week")
    screened = replay(spark, data_dir, store, week, preset, writer="weekly")
    answered = screened.where(F.col("source") == "blocklist").groupBy("url").agg(F.count("*").alias("n"))
    given = UR.listed_urls(blocklist(spark, data_dir)).select("url", F.lit(None).cast("date").alias("added_week"))
    listed = given.unionByName(store.added("weekly").select("url", F.col("part").cast("date").alias("added_week")))
    return listed.join(answered, "url", "left").select("url", "added_week", F.coalesce("n", F.lit(0)).alias("n_answered"))


def blocklist_across_runs(spark, data_dir):
    """What each weekly screening run adds to the shared blocklist, and how many checks every entry answers."""
    return weekly_runs(spark, data_dir, blocklist_store(spark, data_dir))


def blocklist_replay_daily(spark, data_dir):
    """Checks replayed day by day, each day's positives joining the list for later days."""
    return replay_daily(spark, data_dir, blocklist_store(spark, data_dir))


# ---- reference SQL (DuckDB) for the queries SQL can state --------------------

MERGED_CORPUS_SQL = """
SELECT url, label, list_name, n_rows FROM (
  SELECT url, CAST(label AS INTEGER) AS label, list_name, COUNT(*) OVER (PARTITION BY url) AS n_rows,
         ROW_NUMBER() OVER (PARTITION BY url ORDER BY
           CASE list_name WHEN 'benign' THEN 0 WHEN 'phishing' THEN 1 ELSE 2 END, line_id) AS rn
  FROM url_corpus WHERE url IS NOT NULL) t
WHERE rn = 1
"""

CORPUS_LABEL_CONFLICTS_SQL = """
SELECT url,
       COUNT(*) FILTER (WHERE list_name = 'benign') AS n_benign,
       COUNT(*) FILTER (WHERE list_name = 'phishing') AS n_phishing,
       list_sort(list_distinct(list(CAST(label AS INTEGER)))) AS labels,
       first(CAST(label AS INTEGER) ORDER BY CASE list_name WHEN 'benign' THEN 0 WHEN 'phishing' THEN 1 ELSE 2 END,
             line_id) AS kept_label
FROM url_corpus WHERE url IS NOT NULL
GROUP BY url
HAVING (COUNT(*) FILTER (WHERE list_name = 'benign') > 0 AND COUNT(*) FILTER (WHERE list_name = 'phishing') > 0)
    OR COUNT(DISTINCT label) > 1
"""

BLOCKLIST_SUMMARY_SQL = """
SELECT url, COUNT(*) AS n_listed, MIN(listed_at) AS first_listed_at FROM blocklist GROUP BY url
"""

BLOCKLIST_MATCH_SQL = """
SELECT c.check_id, c.url, c.url IN (SELECT url FROM blocklist WHERE url IS NOT NULL) AS listed
FROM (SELECT DISTINCT check_id, url FROM url_checks) c
"""

DAILY_BLOCKLIST_HITS_SQL = """
WITH c AS (SELECT DISTINCT check_id, checked_at, url FROM url_checks)
SELECT CAST(timezone('UTC', checked_at) AS DATE) AS day, COUNT(*) AS n_checks,
       COUNT(*) FILTER (WHERE url IN (SELECT url FROM blocklist WHERE url IS NOT NULL)) AS n_listed,
       COUNT(*) FILTER (WHERE url IN (SELECT url FROM blocklist WHERE url IS NOT NULL)) / COUNT(*) AS share
FROM c GROUP BY 1
"""

LATE_CHECKS_SQL = """
WITH c AS (SELECT DISTINCT check_id, checked_at, received_at FROM url_checks),
d AS (SELECT checked_at, epoch_us(received_at) - epoch_us(checked_at) AS delay_us FROM c)
SELECT CAST(timezone('UTC', checked_at) AS DATE) AS day, COUNT(*) AS n_late,
       CAST(floor(MAX(delay_us) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d WHERE delay_us > CAST(3600000000 AS BIGINT) GROUP BY 1
"""
