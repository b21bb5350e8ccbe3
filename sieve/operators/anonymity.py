"""Publishing people's attributes so that nobody stands out from a crowd of at least k.

Masked records still tell people apart by sex, birth year and region. Here people are
divided again and again along one of these attributes, as long as both sides keep k
people (the Mondrian method). Each group is then published as the values that occur in
it. Groups are as small as the attributes allow, so the table stays as exact as it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage

#: Birth year of people whose year is not known, earlier than all others.
NO_YEAR = -1


def _largest_rest(sizes: DataFrame, value: str, k: int) -> DataFrame:
    """How each group can be divided by one attribute: every value with k people on its own, the others together.

    ``pool`` is null, or the value with which the others stay if they are fewer than k.
    ``parts`` counts the new groups, ``worst`` the people of the largest.
    """
    big = F.col("n") >= k
    found = sizes.groupBy("group").agg(
        F.count_if(big).alias("own"), F.sum(F.when(~big, F.col("n")).otherwise(0)).alias("rest"),
        F.max(F.when(big, F.col("n"))).alias("top"),
        F.min(F.when(big, F.struct("n", F.col(value).alias("value")))).alias("least"))
    joined = F.col("rest").between(1, k - 1)
    return found.select(
        "group", (F.col("own") + (F.col("rest") >= k).cast("int")).alias("parts"),
        F.greatest("top", F.col("rest") + F.when(joined, F.col("least.n")).otherwise(0)).alias("worst"),
        F.when(joined, F.col("least.value")).alias("pool"))


def _year_cut(years: DataFrame, k: int) -> DataFrame:
    """The last year of the earlier side, where both sides have k people, that divides a group most evenly.

    A group has at most as many rows here as there are birth years.
    """
    counts = F.array_sort(F.collect_list(F.struct("birth_year", "n")))
    groups = years.groupBy("group").agg(counts.alias("years"), F.sum("n").alias("size"))
    upto = F.transform("years", lambda y: F.struct(y["birth_year"].alias("year"), F.aggregate(
        F.filter("years", lambda x: x["birth_year"] <= y["birth_year"]), F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("n")))
    options = F.transform(F.filter(upto, lambda y: (y["n"] >= k) & (F.col("size") - y["n"] >= k)), lambda y: F.struct(
        F.greatest(y["n"], F.col("size") - y["n"]).alias("worst"), y["year"].alias("year")))
    return groups.select("group", F.array_min(options).alias("cut"))


def _division(people: DataFrame, k: int) -> DataFrame:
    """For each group that can be divided, by which attribute (``by``) and where: the one whose largest part is smallest."""
    def sizes(value: str) -> DataFrame:
        return people.groupBy("group", value).agg(F.sum("n").alias("n"))

    def named(found: DataFrame, by: str) -> DataFrame:
        option = F.when(F.col("parts") > 1, F.struct("worst", F.lit(by).alias("by"), "pool", F.lit(None).cast("int").alias("year")))
        return found.select("group", option.alias("option"))

    year = _year_cut(sizes("birth_year"), k).select("group", F.when(F.col("cut").isNotNull(), F.struct(
        "cut.worst", F.lit("birth_year").alias("by"), F.lit(None).cast("string").alias("pool"), "cut.year")).alias("option"))
    options = named(_largest_rest(sizes("gender"), "gender", k), "gender").unionByName(
        named(_largest_rest(sizes("region"), "region", k), "region")).unionByName(year)
    return options.groupBy("group").agg(F.min("option").alias("option")).where("option is not null").select("group", "option.*")


def _part(value: Column, size: Column, k: int) -> Column:
    """The part of a group that a value goes to: its own, that of the pool, or the one of all small values."""
    return F.when(size >= k, F.concat(F.lit("="), value)).otherwise(F.coalesce(F.concat(F.lit("="), F.col("pool")), F.lit("rest")))


def k_anonymous(people: DataFrame, k: int = 5) -> DataFrame:
    """Divide people into groups of at least ``k`` and describe each by the values that occur in it.

    ``people`` has one row per person with ``gender`` and ``region`` ('' where unknown) and
    ``birth_year``. Returns ``genders``, ``birth_from``, ``birth_to``, ``regions`` and
    ``n_people``. An unknown year is earlier than all others and shows as null. No person
    fits two groups, and no group can be divided further by one gender, one region or the
    years up to some year. Fewer than k people give no row.

    People are counted by their attributes first, so work and tables do not grow with their number.
    """
    spark = people.sparkSession
    counted = people.groupBy(
        F.coalesce("gender", F.lit("")).alias("gender"), F.coalesce("region", F.lit("")).alias("region"),
        F.coalesce(F.col("birth_year").cast("int"), F.lit(NO_YEAR)).alias("birth_year")).agg(F.count("*").alias("n"))
    open_groups = cut_lineage(spark, counted.withColumn("group", F.lit("")), "people-counts")
    done = []
    while True:
        division = cut_lineage(spark, _division(open_groups, k), "divisions")
        done.append(open_groups.join(division.select("group"), "group", "left_anti"))
        if division.isEmpty():
            break
        divided = open_groups.join(division, "group")
        value = F.when(F.col("by") == "gender", F.col("gender")).when(F.col("by") == "region", F.col("region"))
        sizes = divided.groupBy("group", value.alias("value")).agg(F.sum("n").alias("size"))
        parts = divided.withColumn("value", value).join(sizes, ["group", "value"], "left")
        part = F.when(F.col("by") == "birth_year", F.when(F.col("birth_year") <= F.col("year"), "early").otherwise("late")).otherwise(
            _part(F.col("value"), F.col("size"), k))
        open_groups = cut_lineage(spark, parts.select("gender", "region", "birth_year", "n", F.sha2(F.concat_ws(
            "|", "group", "by", part), 256).alias("group")), "people-counts")
    final = done[0]
    for more in done[1:]:
        final = final.unionByName(more)
    year = F.nullif(F.col("birth_year"), F.lit(NO_YEAR))
    groups = final.groupBy("group").agg(
        F.sort_array(F.collect_set("gender")).alias("genders"), F.min("birth_year").alias("from"), F.max(year).alias("birth_to"),
        F.sort_array(F.collect_set("region")).alias("regions"), F.sum("n").alias("n_people"))
    return groups.where(F.col("n_people") >= k).select("genders", F.nullif("from", F.lit(NO_YEAR)).alias("birth_from"), "birth_to", "regions", "n_people")
