"""Answering question plans: counts of a table by one or two columns, filtered as each plan asks.

A plan is a JSON object with ``filters`` (a list of ``column``, ``op`` and ``value``),
``groupby`` and ``limit``. Plans come from a language model, so anything in them that
does not name a known column or op is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions.payload import JSON_OPTIONS
from sieve.operators.filters import LENIENT_OPS
from sieve.session import cut_lineage

PLAN_SCHEMA = "struct<filters: array<struct<column: string, op: string, value: string>>, groupby: string, limit: string>"


def read_plans(payloads: DataFrame, columns: list[str]) -> DataFrame:
    """``reply_id``, the usable ``filters``, ``keys`` (at most two columns) and ``top`` (null for all) of each plan."""
    known = F.array(*map(F.lit, columns))
    plan = F.from_json("payload", PLAN_SCHEMA, JSON_OPTIONS)
    named = F.coalesce(F.from_json(plan["groupby"], "array<string>"), F.array(plan["groupby"]))
    usable = F.filter(F.transform(F.coalesce(plan["filters"], F.array()), lambda f: F.struct(
        f["column"].alias("column"), F.lower(f["op"]).alias("op"), f["value"].alias("value"))),
        lambda f: F.array_contains(known, f["column"]) & f["op"].isin(*LENIENT_OPS) & (f["value"] != ""))
    limit = F.when(plan["limit"].rlike("^[0-9]+$"), plan["limit"].try_cast("bigint"))
    return payloads.where(F.col("payload").isNotNull()).select(
        "reply_id", F.array_sort(F.array_distinct(usable)).alias("filters"),
        F.slice(F.filter(named, lambda c: F.coalesce(F.array_contains(known, c), F.lit(False))), 1, 2).alias("keys"),
        F.when(limit > 0, limit).alias("top"))


def _usable(pattern: Column) -> Column:
    """The regular expression, or one that matches nothing where it is not valid."""
    return F.coalesce(F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern), F.lit("(?!)"))


def _meets(filters: Column, values: Column) -> Column:
    """Whether a row, a map of texts by column, meets every filter; null never matches."""
    def one(f: Column) -> Column:
        own = values[f["column"]]
        return F.coalesce(F.when(f["op"] == "contains", F.regexp_like(own, f["pattern"]))
                          .when(f["op"] == "startswith", F.startswith(own, f["value"]))
                          .when(f["op"] == "endswith", F.endswith(own, f["value"])).otherwise(own == f["value"]), F.lit(False))

    return F.forall(filters, one)


def read_questions(plans: DataFrame) -> DataFrame:
    """The distinct questions of plans, with what they need from the table.

    ``used`` are all columns that a question names. ``fixed`` are those that must equal a
    value, and ``wanted`` these values, which a row has to have to meet the question.
    """
    equal = F.array_sort(F.filter("filters", lambda f: f["op"] == "eq"))
    checked = F.transform("filters", lambda f: f.withField("pattern", F.when(f["op"] == "contains", _usable(f["value"]))))
    return plans.select("filters", "keys").distinct().select(
        "filters", "keys", checked.alias("checked"),
        F.array_sort(F.array_distinct(F.concat("keys", F.transform("filters", lambda f: f["column"])))).alias("used"),
        F.transform(equal, lambda f: f["column"]).alias("fixed"), F.transform(equal, lambda f: f["value"]).alias("wanted"))


def count_by_sets(table: DataFrame, questions: DataFrame) -> DataFrame:
    """The table counted once by each set of columns that questions use.

    One row per set, combination of ``values`` (texts by column) and columns that some
    question about this set fixes, with the count ``n`` and the fixed columns' values.
    """
    shapes: dict[tuple, list] = {}
    # At most as many as there are ways to name the table's columns.
    for row in questions.select("used", "fixed").distinct().orderBy("used", "fixed").collect():
        shapes.setdefault(tuple(row["used"]), []).append(list(row["fixed"]))
    columns = sorted({c for used in shapes for c in used})
    if not columns:
        counted = table.agg(F.count("*").alias("n"))
        return counted.select(*[F.array().cast("array<string>").alias(c) for c in ("used", "fixed", "wanted")],
                              F.lit(None).cast("map<string,string>").alias("values"), "n")
    texts = table.select(*[F.col(c).cast("string").alias(c) for c in columns])
    counted = texts.groupingSets([[F.col(c) for c in used] for used in shapes], *columns).agg(
        F.count("*").alias("n"), F.grouping_id().alias("_set"))

    def names(of: tuple | list) -> Column:
        return F.array(*map(F.lit, of)).cast("array<string>")

    # In a grouping id, the bits of columns that are left out are set.
    sets = F.create_map(*[x for used, fixed in shapes.items() for x in (
        F.lit(sum(1 << i for i, c in enumerate(reversed(columns)) if c not in used)).cast("bigint"),
        F.struct(names(used).alias("used"), F.array(*map(names, fixed)).alias("fixed")))])
    values = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])
    each = counted.select("n", values.alias("values"), sets[F.col("_set")].alias("set")).select(
        "n", "values", "set.used", F.explode("set.fixed").alias("fixed"))
    return each.withColumn("wanted", F.transform("fixed", lambda c: F.col("values")[c]))


def answer_questions(payloads: DataFrame, table: DataFrame) -> DataFrame:
    """One row per ``reply_id`` and combination of labels ``x`` and ``category`` with its count ``value``.

    ``payloads`` has ``reply_id`` and the plan as ``payload``; nulls have no answer. Filters
    follow the lenient rules, where ``contains`` is a regular expression, and null labels read
    ''. An invalid expression matches nothing and leaves other plans alone. A plan without a
    usable column to group by gets one row with x 'all', even for a count of 0. A limit
    keeps the largest counts, ties to the smaller labels.

    Equal questions are answered once. They meet the combinations of just the columns they
    name, counted first, and of these only the ones that have the values they ask for.
    """
    spark = payloads.sparkSession
    plans = cut_lineage(spark, read_plans(payloads, table.columns), "plans")
    questions = cut_lineage(spark, read_questions(plans), "questions")
    met = count_by_sets(table, questions).join(questions, ["used", "fixed", "wanted"]).where(
        _meets(F.col("checked"), F.col("values")))

    def label(i: int) -> Column:
        return F.when(F.size("keys") > i, F.coalesce(F.col("values")[F.get("keys", F.lit(i))], F.lit("")))

    found = met.select("filters", "keys", F.coalesce(label(0), F.lit("all")).alias("x"), label(1).alias("category"), "n")
    nothing = questions.where(F.size("keys") == 0).select(
        "filters", "keys", F.lit("all").alias("x"), F.lit(None).cast("string").alias("category"), F.lit(0).cast("bigint").alias("n"))
    answers = cut_lineage(spark, found.unionByName(nothing).groupBy("filters", "keys", "x", "category").agg(
        F.sum("n").alias("value")), "answers")
    order = Window.partitionBy("filters", "keys").orderBy(F.desc("value"), "x", "category")
    ranked = answers.withColumn("rank", F.row_number().over(order))
    columns = ["reply_id", "x", "category", "value"]
    whole = plans.where(F.col("top").isNull()).join(answers, ["filters", "keys"]).select(columns)
    cut = plans.where(F.col("top").isNotNull()).join(ranked, ["filters", "keys"]).where(F.col("rank") <= F.col("top"))
    return whole.unionByName(cut.select(columns))
