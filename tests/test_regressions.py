"""Behaviours that are easy to lose: each test pins one of them."""

from sieve.operators import cells as C
from sieve.operators import findings as FD
from sieve.operators import masking as M
from sieve.operators import people as PP

WORDS = "source_path string, page int, x0 double, top double, x1 double, bottom double, text string"


def test_inline_name_comes_from_a_typed_line(spark):
    # Made-up words forming one line with a label, a name and a phone number.
    words = spark.createDataFrame([("f.pdf", 1, 10.0, 10.0, 1.0, 1.0, "성명:"), ("f.pdf", 1, 40.0, 10.5, 1.0, 1.0, "홍길동"),
                                   ("f.pdf", 1, 80.0, 11.0, 1.0, 1.0, "010-1234-5678")], WORDS)
    grids = spark.createDataFrame([], "source_path string, page int, table_no int, grid array<array<string>>")
    sheet = spark.createDataFrame([], C.CELL_SCHEMA)
    found = FD.detect_pii(C.all_cells(sheet, words, grids, 2.5)).collect()
    lines = sorted((f.pii_type, f.text) for f in found if f.source_type == "pdf_line")
    assert lines == [("name", "홍길동"), ("phone", "성명: 홍길동 010-1234-5678")]


def test_lines_never_mix_files(spark):
    words = spark.createDataFrame([("a.pdf", 1, 10.0, 10.0, 1.0, 1.0, "a"), ("b.pdf", 1, 20.0, 10.0, 1.0, 1.0, "b")],
                                  WORDS)
    lines = sorted((r.source_path, r.text) for r in C.assemble_lines(words, 2.5).collect())
    assert lines == [("a.pdf", "a"), ("b.pdf", "b")]


def test_unchosen_types_keep_their_text(spark):
    rows = [("1", "name", "p", "xlsx", "s", 1, 1, "성명", None, "홍길동"),
            ("2", "phone", "p", "xlsx", "s", 1, 2, "연락처", None, "010-1234-5678")]
    df = spark.createDataFrame(rows, "id string, pii_type string, source_path string, source_type string, "
                                     "container string, row bigint, col int, header string, bbox array<double>, "
                                     "text string")
    out = {r.id: r.masked_text for r in M.mask_findings(df, enabled="phone", output_mode="masked_only").collect()}
    assert out == {"1": "홍길동", "2": "010-****-5678"}
    both = M.mask_findings(df, output_mode="both").collect()
    assert {r.id: (r.text, r.masked_text) for r in both}["1"] == ("홍길동", "홍*동")


def test_people_on_other_sheets_stay_apart(spark):
    rows = [("1", "name", "p", "xlsx", "s1", 1, 1, "성명", None, "홍*동"),
            ("2", "name", "p", "xlsx", "s2", 1, 1, "성명", None, "김*수"),
            ("3", "phone", "p", "xlsx", "s1", 1, 2, "연락처", None, "010-****-5678")]
    df = spark.createDataFrame(rows, "id string, pii_type string, source_path string, source_type string, "
                                     "container string, row bigint, col int, header string, bbox array<double>, "
                                     "text string")
    people = {r.container: (r.name, r.phone) for r in PP.pivot_people(df).collect()}
    assert people == {"s1": ("홍*동", "010-****-5678"), "s2": ("김*수", None)}
