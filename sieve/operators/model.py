"""The phishing-URL model: feature stage, boosted trees, scoring and evaluation.

A model is a ``PipelineModel`` of three stages: an ``SQLTransformer`` that
computes the lexical features from the column ``model_url`` (and joins
nothing), a ``VectorAssembler`` and a ``GBTClassifierModel``. Saving the
pipeline saves the feature stage with the trees, so a loaded model scores a
URL exactly as the one in memory.

Training reads the URL with ``normalize`` on (trimmed, http/https prefix
dropped); serving reads it as written. That asymmetry is part of how the
served model is defined and is kept: ``model_url`` is chosen by the caller.

Host lookups (domain age, SOA TTL) are not part of the feature stage: they
come from a snapshot table joined before the pipeline, as columns
``domain_created_days`` and ``soa_default_ttl``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import url as U
from sieve.operators.rows import keep_where
from sieve.session import cut_lineage, new_path

THRESHOLD = 0.5
#: Training rows that one task reads in each pass of boosting.
ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class Preset:
    """One training recipe: which features, which trees."""

    name: str
    features: tuple[str, ...]
    scaled: bool
    trees: int = 200
    depth: int = 4
    rate: float = 0.1
    positive_weight: float | None = None
    host_features: tuple[str, ...] = field(default_factory=tuple)


# The served model: scaled features of the normalised URL, 200 trees, depth 4, rate 0.5.
SERVED = Preset("served", tuple(U.FEATURES), scaled=True, rate=0.5)
# Raw features plus domain age and SOA TTL of the host.
WHOIS_DNS = Preset("whois_dns", tuple(U.FEATURES) + ("domain_created_days", "soa_default_ttl"), scaled=False,
                   host_features=("domain_created_days", "soa_default_ttl"))
# Raw features plus SOA TTL, positives weighted 19.37.
DNS_WEIGHTED = Preset("dns_weighted", tuple(U.FEATURES) + ("soa_default_ttl",), scaled=False,
                      positive_weight=19.37, host_features=("soa_default_ttl",))
# Raw features with an https flag in fourth place, deeper trees.
NOTEBOOK = Preset("notebook", tuple(U.NOTEBOOK_FEATURES), scaled=False, depth=6)


FEATURE_PREFIX = "_f_"
VALID = FEATURE_PREFIX + "valid"


def feature_sql(preset: Preset) -> str:
    """The feature stage's statement: the lexical features the preset uses, from ``model_url``.

    The output also carries ``_f_valid`` (the URL parses) and the parser's
    helper columns, all prefixed ``_f_``.
    """
    lexical = [f for f in preset.features if f not in preset.host_features]
    layers = U.feature_layers("model_url", preset.scaled, lexical, FEATURE_PREFIX)
    return U.layers_statement(layers, ["*"])


def with_features(rows: DataFrame, preset: Preset, normalize: bool) -> DataFrame:
    """``rows`` (url[, host features]) with the preset's features and ``_f_valid``, to be stored and used many times."""
    model_url = F.expr(U.normalize_url_sql("`url`")) if normalize else F.col("url")
    featured = SQLTransformer(statement=feature_sql(preset)).transform(rows.withColumn("model_url", model_url))
    return featured.select(*dict.fromkeys([*rows.columns, *preset.features, VALID]))


def training_frame(rows: DataFrame, preset: Preset, normalize: bool) -> DataFrame:
    """One row for each distinct (features, label) of ``rows`` (url, label[, host features]).

    Rows that come from ``with_features`` are taken with the features they have.

    ``weight`` is the number of URLs it stands for, times the preset's weight
    of positives. Trees see only features, so nothing is lost, and many URLs
    share theirs. URLs that do not parse are left out.
    """
    featured = rows if VALID in rows.columns else with_features(rows, preset, normalize)
    label = F.col("label").cast("double")
    needed = keep_where(featured.select(*preset.features, label.alias("label"), VALID), F.col(VALID))
    grouped = needed.groupBy(*preset.features, "label").agg(F.count("*").cast("double").alias("weight"))
    if preset.positive_weight is None:
        return grouped
    return grouped.withColumn("weight", F.when(F.col("label") == 1, F.col("weight") * preset.positive_weight)
                              .otherwise(F.col("weight")))


def boosting_rows(spark: SparkSession, frame: DataFrame, order: list[str]) -> DataFrame:
    """``frame`` written once, in a fixed order of rows, as boosting reads it many times.

    Its files are too small for Spark to split, so each holds about ``ROWS_PER_TASK`` rows: every pass
    over a large table then uses many tasks, and one over a small table does not wait for idle ones.
    """
    ordered = cut_lineage(spark, frame.orderBy(*order), "training-rows")
    parts = ordered.count() // ROWS_PER_TASK
    if parts < 2:
        return ordered
    return cut_lineage(spark, ordered.repartitionByRange(parts, *order).sortWithinPartitions(*order), "training-rows")


def fit(spark: SparkSession, rows: DataFrame, preset: Preset, normalize: bool, seed: int = 42) -> PipelineModel:
    """Fit the preset on the rows whose URL parses; the pipeline it returns includes the feature stage."""
    assembler = VectorAssembler(inputCols=list(preset.features), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=preset.trees, maxDepth=preset.depth,
        stepSize=preset.rate, lossType="logistic", seed=seed, checkpointInterval=10, cacheNodeIds=False,
    )
    frame = boosting_rows(spark, training_frame(rows, preset, normalize), [*preset.features, "label"])
    return PipelineModel([SQLTransformer(statement=feature_sql(preset)), assembler, gbt.fit(assembler.transform(frame))])


def score(model: PipelineModel, rows: DataFrame, normalize: bool = False,
          threshold: float = THRESHOLD) -> DataFrame:
    """``rows`` with ``probability`` of phishing and ``prediction`` (1 when strictly above threshold).

    A URL that does not parse gets null probability and prediction.
    """
    keep = rows.columns
    frame = rows.withColumn("model_url", F.expr(U.normalize_url_sql("`url`")) if normalize else F.col("url"))
    out = model.transform(frame)
    p = F.when(F.col(VALID), vector_to_array(F.col("probability"))[1])
    return out.select(*keep, p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability").isNotNull(),
                             (F.col("probability") > F.lit(threshold)).cast("int")))


def score_features(spark: SparkSession, model: PipelineModel, rows: DataFrame, preset: Preset,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Like ``score`` for rows from ``with_features``, without those whose URL does not parse.

    Trees see only features and many URLs share theirs, so each distinct combination is scored once.
    """
    valid = rows.where(VALID)
    features = list(preset.features)
    distinct = PipelineModel(model.stages[1:]).transform(valid.select(*features).distinct())
    p = vector_to_array(F.col("probability"))[1]
    scores = cut_lineage(spark, distinct.select(*features, p.alias("probability")), "feature-scores")
    return valid.join(scores, features).drop(*features, VALID).withColumn(
        "prediction", (F.col("probability") > F.lit(threshold)).cast("int"))


def importances(spark: SparkSession, model: PipelineModel, preset: Preset) -> DataFrame:
    """One row per feature in model order: (pos, feature, importance); they sum to 1."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, f, float(imp[i])) for i, f in enumerate(preset.features)]
    return spark.createDataFrame(rows, "pos int, feature string, importance double")


def classification_report(scored: DataFrame) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support, with macro and weighted means.

    One aggregation to a single row of confusion counts, then five rows built
    from it; undefined ratios are 0.
    """
    lab, pred = F.col("label").cast("int"), F.col("prediction").cast("int")
    c = scored.agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = ratio(tp + tn, n)
    f0, f11 = f1(p0, r0), f1(p1, r1)

    def w(a, b):
        return F.coalesce(F.try_divide(a * s0 + b * s1, n.cast("double")), F.lit(0.0))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f11, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f11) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f11), n),
    )
    return c.select(F.inline(rows))


# ---- fitted-model reuse -----------------------------------------------------

_FITTED: dict[tuple, PipelineModel] = {}


def cached_fit(spark: SparkSession, key: tuple, make) -> PipelineModel:
    """Fit once per session and key; later calls reuse the fitted pipeline.

    ``make`` is a zero-argument function that fits the model. The key must
    name everything the fit depends on (preset and input table).
    """
    full = (spark.sparkContext.applicationId,) + key
    if full not in _FITTED:
        _FITTED[full] = make()
    return _FITTED[full]


def save(spark: SparkSession, model: PipelineModel, name: str) -> str:
    """Save the whole pipeline (feature stage included) under a new path in the shared folder."""
    path = new_path(spark, f"model-{name}")
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def compare(scores: DataFrame, presets: list[str]) -> DataFrame:
    """Accuracy, and precision, recall and F1 of phishing, for each preset on the same URLs.

    ``scores`` has ``preset``, ``url``, ``label`` and ``probability``, one row per preset and
    url. Only URLs that every preset scored are judged; a ratio without a denominator is 0.
    """
    by_url = scores.groupBy("url").agg(F.max("label").alias("label"), *[
        F.max(F.when(F.col("preset") == name, F.col("probability"))).alias(f"p{i}") for i, name in enumerate(presets)])
    judged = by_url.dropna(subset=[f"p{i}" for i in range(len(presets))])
    phishing, counts = F.col("label") == 1, []
    for i in range(len(presets)):
        flagged = F.col(f"p{i}") > 0.5
        counts += [F.count_if(flagged).alias(f"flagged{i}"), F.count_if(flagged & phishing).alias(f"hits{i}"),
                   F.count_if(flagged == phishing).alias(f"right{i}")]
    totals = judged.agg(F.count("*").alias("n_test"), F.count_if(phishing).alias("n_phishing"), *counts)
    rows = totals.select("n_test", "n_phishing", F.inline(F.array(*[
        F.struct(F.lit(name).alias("preset"), *[F.col(f"{c}{i}").alias(c) for c in ("flagged", "hits", "right")])
        for i, name in enumerate(presets)])))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    hits, flagged, n = F.col("hits"), F.col("flagged"), F.col("n_phishing")
    return rows.select("preset", "n_test", "n_phishing", ratio(F.col("right"), F.col("n_test")).alias("accuracy"),
                       ratio(hits, flagged).alias("precision"), ratio(hits, n).alias("recall"),
                       ratio(2 * hits, flagged + n).alias("f1"))
