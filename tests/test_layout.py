"""PDF words into lines and cells, inline names, dedupe modes and the drop audit."""

from pyspark.sql import functions as F

from sieve.operators import cells as C
from sieve.operators import findings as FD

WORDS = "source_path string, page int, x0 double, top double, x1 double, bottom double, text string"


def test_lines_anchor_on_first_word(spark):
    # Made-up words: (x0, top, text) on page 1.
    words = spark.createDataFrame([("f.pdf", 1, 50.0, 10.0, 60.0, 20.0, "홍길동"),
                                   ("f.pdf", 1, 10.0, 12.0, 40.0, 22.0, "성명:"),
                                   ("f.pdf", 1, 10.0, 14.0, 40.0, 24.0, "끝")], WORDS)
    lines = C.assemble_lines(words, 2.5).orderBy("anchor_top").collect()
    assert [(r.text, r.line_id) for r in lines] == [("성명: 홍길동", "line::page=1::10"), ("끝", "line::page=1::14")]
    names = FD.inline_names(C.assemble_lines(words, 2.5)).collect()
    assert [r.name for r in names] == ["홍길동"]


def test_lines_are_anchored_not_chained(spark):
    tops = [0.0, 2.0, 4.0, 6.0, 9.0]
    words = spark.createDataFrame([("f.pdf", 1, float(i), t, 1.0, 1.0, f"w{i}") for i, t in enumerate(tops)], WORDS)
    lines = C.assemble_lines(words, 2.5).orderBy("anchor_top").collect()
    assert [r.anchor_top for r in lines] == [0.0, 4.0, 9.0]
    assert [r.text for r in lines] == ["w0 w1", "w2 w3", "w4"]


def test_word_and_table_cells(spark):
    words = spark.createDataFrame([("f.pdf", 1, 97.5, 41.824, 1.0, 1.0, "  x "), ("f.pdf", 1, None, None, 1.0, 1.0, "y"),
                                   ("f.pdf", 1, 1.0, 1.0, 1.0, 1.0, " ")], WORDS)
    cells = C.pdf_word_cells(words).orderBy("text").collect()
    assert [c.text for c in cells] == ["x", "y"]
    assert cells[0].bbox == [97.5, 41.824, 1.0, 1.0] and cells[1].bbox is None
    import hashlib
    assert cells[0].id == hashlib.sha256("f.pdf||pdf_text||1||97.5||41.824||x".encode()).hexdigest()[:16]
    assert cells[1].id == hashlib.sha256("f.pdf||pdf_text||1||None||None||y".encode()).hexdigest()[:16]
    grids = spark.createDataFrame([("f.pdf", 2, 1, [[" 성명 ", "연락처"], ["홍길동", None, "extra"], ["  "]])],
                                  "source_path string, page int, table_no int, grid array<array<string>>")
    t = C.pdf_table_cells(grids).collect()
    assert [(c.row, c.col, c.header, c.text, c.container) for c in t] == [
        (1, 1, "성명", "홍길동", "page=2,table_1"), (1, 3, "", "extra", "page=2,table_1")]


def _findings(spark, rows):
    cells = spark.createDataFrame(rows, C.CELL_SCHEMA)
    return FD.typed_findings(cells, inline=False)


def test_dedupe_modes(spark):
    # One made-up name in rows 1 and 2 of a column, with row 1's record given twice.
    row = ("id1", "a.xlsx", "xlsx", "s", 1, 1, "성명", None, "홍길동")
    rows = [row, row, ("id2", "a.xlsx", "xlsx", "s", 2, 1, "성명", None, "홍길동")]
    found = _findings(spark, rows)
    counts = {m: FD.dedupe_findings(found, m).count() for m in FD.DEDUPE_MODES}
    assert counts == {"none": 3, "by_location": 2, "by_id": 2, "by_text": 1}
    once = FD.dedupe_findings(found, "by_location")
    assert FD.dedupe_findings(once.withColumn("_pass", F.lit(0)), "by_location").count() == 2


def test_findings_plus_drops_cover_every_cell(spark):
    rows = [("a", "f.xlsx", "xlsx", "s", 1, 1, "성명", None, "홍길동"),
            ("a", "f.xlsx", "xlsx", "s", 1, 1, "성명", None, "홍길동"),
            ("b", "f.xlsx", "xlsx", "s", 1, 2, "비고", None, "메모"),
            ("c", "f.xlsx", "xlsx", "s", 2, 2, "이메일", None, " ")]
    cells = spark.createDataFrame(rows, C.CELL_SCHEMA)
    found = FD.detect_pii(cells, inline=False).count()
    drops = FD.drop_audit(cells, inline=False)
    assert found + drops.count() == len(rows)
    assert sorted(r.drop_reason for r in drops.collect()) == ["classify:None", "dedupe:by_location"]


def test_dropped_copies_show_raw_text(spark):
    # A made-up name cell delivered twice with edge spaces.
    row = ("a", "f.xlsx", "xlsx", "s", 1, 1, "성명", None, " 홍길동 ")
    cells = spark.createDataFrame([row, row], C.CELL_SCHEMA)
    drops = FD.drop_audit(cells, inline=False).collect()
    assert [(d.text, d.drop_reason, d.pii_type, d.norm_text) for d in drops] == [
        (" 홍길동 ", "dedupe:by_location", "name", None)]
    assert [f.text for f in FD.detect_pii(cells, inline=False).collect()] == ["홍길동"]
