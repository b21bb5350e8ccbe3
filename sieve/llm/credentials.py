"""Secrets in texts: keys and tokens by their form, and other credentials by how hard they are to guess.

Patterns find assignments to names like ``password`` or ``token``, access keys and long
hexadecimal strings. People also write credentials in ways that no such pattern covers
("the passphrase is ..."). There, whatever stands in the place of a value is a secret only
if it is hard to guess: "the password is wrong" gives nothing away.

How hard is the smallest number of guesses over all ways to cut the value into pieces:
words of the corpus by their frequency, dates, repeats, keyboard walks, and single
characters by brute force. Dynamic programming finds that way in time proportional to the
value's length. Numbers of guesses are given as their logarithm to base 10.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sieve.session import cut_lineage

#: Kinds of spans, in the order in which those with the same start are listed.
KINDS = ["assign", "access", "hex", "credential"]

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = r"AKIA[A-Z0-9]+", r"[0-9a-f]+"
#: Least characters of an assigned value, an access key and a hexadecimal string.
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Where texts name a credential before they give it, and where addresses hold one.
CONTEXT = (r"""(?:\b(?:pass(?:word|wd|phrase|code)?|pwd|pin|login|secret|token|credentials?|(?:api|access|auth|private|secret)[ _-]?key)"""
           r"""["')\]]*[ \t\r\n]*(?:\bis\b|\bwas\b|[:=]+>?|->)|--(?:password|passwd|token|secret)[ =]|\bbearer )"""
           r"""[ \t\r\n]*["'`(<\[]*([^ \t\r\n"'`<>,;)\]]{6,})""")
ADDRESS = r"""://[^ \t\r\n:/@]+:([^ \t\r\n/@]{6,})@"""

#: Guesses, as a power of ten, from which a value is hard to guess.
HARD = 8.0

#: Letters of a word that a piece of a value can be.
WORD_LETTERS = (3, 24)

#: Digits and signs that stand for letters, as people write them in passwords.
LOOKALIKES = str.maketrans("013457@$!", "oleastasi")

#: Keys of the four rows of a keyboard, one below the other.
KEY_ROWS = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
KEYS = {key: (row, place) for row, keys in enumerate(KEY_ROWS) for place, key in enumerate(keys)}

DAY = r"(?:0?[1-9]|[12][0-9]|3[01])"
MONTH = r"(?:0?[1-9]|1[0-2])"
YEAR = r"(?:19|20)[0-9]{2}"
#: Written dates and how many there are of each form.
DATES = [(re.compile(f"(?=({YEAR}[-/.]?{MONTH}[-/.]?{DAY}|{DAY}[-/.]?{MONTH}[-/.]?{YEAR}))"), 200 * 366 * 4),
         (re.compile(f"(?=({YEAR}))"), 200)]
#: Longest unit of a repeat.
REPEATS = [re.compile(r"(.{%d})\1+" % n, re.DOTALL) for n in range(1, 9)]

SPAN = "struct<start: long, kind: int, end: long, value: string>"


def brute_force(text: str) -> float:
    """Guesses for a text of unrelated characters."""
    return sum(1.0 if "0" <= c <= "9" else math.log10(26) if c.isalpha() else math.log10(33) for c in text)


def words_in(value: str, letters: tuple[int, int] = WORD_LETTERS) -> Iterator[tuple[int, str]]:
    """Every piece of a value that could be a word, and where it starts; signs are read as the letters they look like."""
    plain = value.translate(LOOKALIKES)
    for run in re.finditer(r"[^\W\d_]+", plain):
        for start in range(run.start(), run.end()):
            for end in range(start + letters[0], min(start + letters[1], run.end()) + 1):
                yield start, plain[start:end].lower()


def key_step(a: str, b: str) -> tuple[int, int] | None:
    """Rows and places from one key to another next to it."""
    if a == b or a not in KEYS or b not in KEYS:
        return None
    step = KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1]
    return step if max(map(abs, step)) == 1 else None


def order_step(a: str, b: str) -> int | None:
    """From a character to the one before or after it in the alphabet."""
    return ord(b) - ord(a) if abs(ord(b) - ord(a)) == 1 else None


def walks(value: str, step_of: Callable) -> Iterator[tuple[int, int, float]]:
    """Spans of three or more characters, each one step from the last, and their guesses: length, first key and turns."""
    keys = value.lower()
    start, turns, before = 0, 0, None
    for i in range(1, len(keys) + 1):
        step = step_of(keys[i - 1], keys[i]) if i < len(keys) else None
        if step is None:
            if i - start >= 3:
                yield start, i, math.log10(len(KEYS) * (i - start)) + turns * math.log10(8)
            start, turns = i, 0
        else:
            turns += step != before
        before = step


def guesses(value: str, frequency: dict[str, float]) -> float:
    """The fewest guesses over all cuts of ``value`` into pieces.

    ``frequency`` gives the share of each word among all words; a word of share p takes 1/p guesses.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, word in words_in(value):
        if word in frequency:
            own = value[start:start + len(word)]
            changed = sum(a != b for a, b in zip(own.lower(), word, strict=True)) + (own != own.lower())
            ending.setdefault(start + len(word), []).append((start, -math.log10(frequency[word]) + changed * math.log10(2)))
    for pattern, count in DATES:
        for found in pattern.finditer(value):
            ending.setdefault(found.end(1), []).append((found.start(1), math.log10(count)))
    for pattern in REPEATS:
        for found in pattern.finditer(value):
            times = (found.end() - found.start()) // len(found[1])
            ending.setdefault(found.end(), []).append((found.start(), brute_force(found[1]) + math.log10(times)))
    for start, end, cost in (*walks(value, key_step), *walks(value, order_step)):
        ending.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end in range(1, len(value) + 1):
        single = best[-1] + brute_force(value[end - 1])
        best.append(min([single, *(best[start] + cost for start, cost in ending.get(end, []))]))
    return best[-1]


def spans_of(text: str) -> list[dict]:
    """All spans of a text whose form or context makes them credentials, those by context still to be judged."""
    found = [(m.start(), 0, m.end(), m[2]) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= MIN_ASSIGN]
    known = [(start, end) for start, _, end, _ in found]
    found += [(m.start(), 1, m.end(), None) for m in re.finditer(ACCESS, text) if len(m[0]) >= MIN_ACCESS]
    # A run of so many digits is the same as any run that turns out to have as many.
    found += [(m.start(), 2, m.end(), None) for m in re.finditer(HEX[:-1] + "{%d,}" % MIN_HEX, text)]
    at = 0
    for m in sorted([*re.finditer(CONTEXT, text, re.I | re.A), *re.finditer(ADDRESS, text)], key=lambda m: m.start(1)):
        value = m[1].rstrip(".:!?")
        start, end = m.start(1), m.start(1) + len(value)
        while at < len(known) and known[at][1] <= start:
            at += 1
        if at == len(known) or known[at][0] >= end:
            found.append((start, 3, end, value))
    return [dict(zip(("start", "kind", "end", "value"), span, strict=True)) for span in sorted(set(found), key=lambda s: s[:3])]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each text. A quick search over all texts leaves those that can have any."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string())]))
    for batch in batches:
        texts = batch.column(1)
        likely = pc.match_substring_regex(texts, f"{ACCESS}|{HEX[:-1]}{{{MIN_HEX}}}|{ADDRESS}")
        for pattern in (ASSIGN, CONTEXT):
            likely = pc.or_(likely, pc.match_substring_regex(texts, pattern, ignore_case=True))
        found = [spans_of(text.as_py()) if hit else [] for text, hit in zip(texts, likely.to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=[batch.schema.names[0], "spans"])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each batch; the empty word counts all of them."""
    for batch in batches:
        tokens = pc.value_counts(pc.list_flatten(pc.utf8_split_whitespace(pc.utf8_lower(batch.column(0)))))
        words, counts = pc.utf8_trim(tokens.field("values"), characters=""".,:;!?"'()[]*#"""), tokens.field("counts")
        letters = pc.utf8_length(words)
        fit = pc.and_(pc.utf8_is_alpha(words), pc.and_(pc.greater_equal(letters, WORD_LETTERS[0]), pc.less_equal(letters, WORD_LETTERS[1])))
        words, counts = words.filter(fit), counts.filter(fit)
        total = pa.array([pc.sum(counts).as_py() or 0], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([words, pa.array([""])]), pa.concat_arrays([counts, total])], names=["word", "n"])


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each value with every word that may be in it, the empty one included."""
    for batch in batches:
        for value in batch.column(0).to_pylist():
            words = ["", *{word for _, word in words_in(value)}]
            yield pa.RecordBatch.from_arrays([pa.array([value] * len(words)), pa.array(words)], names=["value", "word"])


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The guesses that each value takes, given the frequencies of the words in it."""
    for batch in batches:
        costs = [guesses(value, {w["word"]: w["share"] for w in words})
                 for value, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.float64())], names=["value", "guesses"])


def value_guesses(values: DataFrame, texts: DataFrame) -> DataFrame:
    """Each distinct ``value`` with its ``guesses``; words get their frequencies from all ``texts``.

    Only words that occur in a value are counted through to the end. What a word owes to
    being a credential itself, as often as that is copied, does not make it a known word.
    """
    spark = values.sparkSession
    distinct = values.groupBy("value").agg(F.count("*").alias("uses"))
    parts = cut_lineage(spark, distinct.select("value").mapInArrow(pieces, "value string, word string"), "value-pieces")
    counted = texts.mapInArrow(count_words, "word string, n long").join(parts.select("word").distinct(), "word")
    own = distinct.select(F.lower("value").alias("word"), (-F.col("uses")).alias("n"))
    words = cut_lineage(spark, counted.unionByName(own).groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    total = words.where("word = ''").select(F.col("n").alias("total")).first()
    known = words.where("word <> ''").select("word", (F.col("n") / (total.total if total else 1)).alias("share"))
    held = parts.join(known, "word", "left").groupBy("value").agg(
        F.collect_list(F.when(F.col("share").isNotNull(), F.struct("word", "share"))).alias("words"))
    return held.mapInArrow(judge, "value string, guesses double")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hard: float = HARD) -> DataFrame:
    """The secrets of every text: the id column and ``spans``, a list of ``start``, ``kind``, ``end`` and ``guesses``.

    ``start`` and ``end`` (exclusive) count code points, ``kind`` is a place in ``KINDS``.
    Spans are ordered by start, then kind. Assignments, access keys and hexadecimal strings
    are listed by their form alone; a value that only its context makes a credential, and
    that is no part of an assignment, is listed if it takes 10 to the power ``hard`` guesses
    or more. ``guesses`` is that power for assigned and other credential values, else null.

    Whole texts are read. A null or empty text has no spans. Rows are kept one for one;
    repeated rows and null ids have rows of their own, other columns are left out.
    Intermediate tables in the shared folder hold the values found.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    schema = StructType([texts.schema[id_col], *StructType.fromDDL(f"spans array<{SPAN}>")])
    found = cut_lineage(spark, texts.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()), "credential-spans")
    each = found.select("row", F.explode("spans").alias("span")).where("span.value is not null").select("row", "span", "span.value")
    # Written, so that the join can split a value with very many copies.
    costs = cut_lineage(spark, value_guesses(each.select("value"), texts.select("_text")), "value-guesses")
    judged = each.join(costs, "value").groupBy("row").agg(F.map_from_entries(F.collect_set(F.struct(
        "value", "guesses"))).alias("guesses"))

    def cost(span: Column) -> Column:
        return F.col("guesses")[span["value"]]

    listed = F.transform(F.filter("spans", lambda s: (s["kind"] < 3) | (cost(s) >= hard)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), cost(s).alias("guesses")))
    return found.join(judged, "row", "left").select(id_col, listed.alias("spans"))
