"""Secret scans on made-up credentials, with a plain search for the least guesses."""

import math
import re

import pytest

from sieve.llm import credentials as CR

# All credentials below are made up for the test.
WORDS = {"correct": 1e-3, "horse": 1e-3, "wrong": 1e-2, "password": 1e-2, "dragon": 1e-4}


def plain_guesses(value, at=0):
    """The fewest guesses by trying every cut into words and single characters."""
    if at == len(value):
        return 0.0
    best = CR.brute_force(value[at]) + plain_guesses(value, at + 1)
    for word, share in WORDS.items():
        if value.startswith(word, at):
            best = min(best, -math.log10(share) + plain_guesses(value, at + len(word)))
    return best


@pytest.mark.parametrize("value", ["correcthorse", "xcorrect9horse", "wrong", "kdragonq", "zv8k"])
def test_guesses_are_the_least_over_all_cuts(value):
    assert CR.guesses(value, WORDS) == pytest.approx(plain_guesses(value))


def test_patterns_make_values_easy():
    easy = ["aaaaaaaaaaaaaaaa", "qwertyuiop", "2021-03-04", "P4ssw0rd", "abcdefgh", "k3k3k3k3k3"]
    assert all(CR.guesses(v, WORDS) < 6 for v in easy)
    assert CR.guesses("x8Kq2vTz0LmW", WORDS) > 12
    assert CR.guesses("", WORDS) == 0
    assert CR.guesses("q" * 100_000 + "Zz9", WORDS) < 12


def test_form_and_context():
    key, digits = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2
    text = f'é🙂 Token = "{digits}" pwd abc api_key: ab12 secret=token=abcdef {key} AKIA123 --password Xk9vQ2mz, ftp://me:Xk9vQ2mz@h.example'
    found = [(CR.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in CR.spans_of(text)]
    assert found == [("assign", f'Token = "{digits}'), ("hex", digits), ("assign", "secret=token=abcdef"), ("access", key),
                     ("credential", "Xk9vQ2mz"), ("credential", "Xk9vQ2mz")]


def test_whole_table(spark):
    calm = "the password is rejected when it is wrong and the answer was rejected again. " * 40
    texts = [calm, "the passphrase is Xk9vQ2mz8R.", None, "", "a " * 50_000 + "token: zzzzzz9", "my login is letmeinplease",
             "The pin is xqvkzjwpf"] + ["The pin is xqvkzjwpf"] * 30
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x"), (None, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = CR.find_secrets(docs).collect()
    assert len(found) == len(rows)
    spans = {r.doc_id: [(CR.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found}
    assert spans[0] == spans[2] == spans[3] == [] and spans[4] == [("assign", 100_000, 100_014)]
    assert spans[1] == spans[None] == [("credential", 18, 28)] and spans[5] == [("credential", 12, 25)]
    assert all(spans[i] == [("credential", 11, 20)] for i in range(6, len(texts)))
    assert next(s.guesses for r in found if r.doc_id == 4 for s in r.spans) < 4


def test_spans_by_form_equal_a_plain_search(spark):
    texts = ["deadbeef" * 3, "deadbeef" * 2 + "abcdef7", "xAKIA" + "A" * 16 + "b", "secret: token: abcdef", "TOKEN:'ab_c.d=" + "-" * 9]
    for text in texts:
        plain = [(m.start(), 0, m.end()) for m in re.finditer(CR.ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s["start"], s["kind"], s["end"]) for s in CR.spans_of(text) if s["kind"] < 3] == sorted(plain)


def test_no_documents(spark):
    assert CR.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
