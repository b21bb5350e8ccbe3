"""Hot keys: a third of all rows on one key must give whole, exact results."""

from pyspark.sql import functions as F

from sieve.operators import cells as C
from sieve.operators import findings as FD
from sieve.operators import urls as UR


def test_hot_cell_copies(spark):
    # Made-up cells: 4,000 copies of one name cell and 8,000 distinct ones.
    hot = spark.range(0, 4000).select(
        F.lit("hot").alias("id"), F.lit("big.xlsx").alias("source_path"), F.lit("xlsx").alias("source_type"),
        F.lit("s").alias("container"), F.lit(1).cast("bigint").alias("row"), F.lit(1).alias("col"),
        F.lit("성명").alias("header"), F.lit(None).cast("array<double>").alias("bbox"), F.lit("홍길동").alias("text"))
    rest = spark.range(2, 8002).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("id"), F.lit("big.xlsx").alias("source_path"),
        F.lit("xlsx").alias("source_type"), F.lit("s").alias("container"), F.col("id").alias("row"),
        F.lit(1).alias("col"), F.lit("성명").alias("header"), F.lit(None).cast("array<double>").alias("bbox"),
        F.lit("김철수").alias("text"))
    cells = hot.unionByName(rest).repartition(8)
    found = FD.detect_pii(cells, inline=False)
    assert found.count() == 8001
    drops = FD.drop_audit(cells, inline=False)
    assert drops.count() == 3999 and drops.where(F.col("id") != "hot").count() == 0
    by_text = FD.dedupe_findings(FD.typed_findings(cells, inline=False), "by_text")
    assert sorted(r.text for r in by_text.collect()) == ["김철수", "홍길동"]


def test_hot_page_lines(spark):
    # One page holds a third of the words: 300 lines of 20 words each.
    words = spark.range(0, 6000).select(
        F.when(F.col("id") < 2000, "big.pdf").otherwise(F.concat(F.lit("f"), (F.col("id") % 50).cast("string"),
                                                                 F.lit(".pdf"))).alias("source_path"),
        F.lit(1).alias("page"), (F.col("id") % 20).cast("double").alias("x0"),
        (F.floor(F.col("id") / 20) * 10.0 + (F.col("id") % 3) * 0.5).alias("top"),
        F.lit(1.0).alias("x1"), F.lit(1.0).alias("bottom"), F.col("id").cast("string").alias("text"))
    lines = C.assemble_lines(words, 2.5)
    big = lines.where(F.col("source_path") == "big.pdf")
    assert big.count() == 100
    assert all(len(r.text.split()) == 20 for r in big.collect())


def test_hot_url_merge(spark):
    rows = spark.range(0, 9000).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 2 == 0, "benign").otherwise("phishing").alias("list_name"),
        F.when(F.col("id") < 3000, F.lit("https://hot.example/")).otherwise(
            F.concat(F.lit("https://u"), F.col("id").cast("string"), F.lit(".example/"))).alias("url"),
        (F.col("id") % 2).cast("int").alias("label"))
    merged = UR.merge_url_corpus(rows)
    hot = merged.where(F.col("url") == "https://hot.example/").first()
    assert merged.count() == 6001 and (hot.label, hot.list_name, hot.n_rows) == (0, "benign", 3000)
