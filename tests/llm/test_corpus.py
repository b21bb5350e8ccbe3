"""Corpus operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from sieve.llm import bpe, exact_dedup, hmm, html_text, licenses, mixing, neighbours, simhash, token_files, toxicity
from sieve.operators import components

# Made-up texts: odd white space, special tokens, other scripts, empty, missing and repeated rows.
TEXTS = ["The cat sat on the mat.", "the cat  sat on the mat.", "The cat sat on the mat. ", "", None, " ", "\n\n a  b\t c",
         "x <|endoftext|> y<|endoftext|>", "it's 'sfoo don't", "é ß ÀÉ İ Σς", "日本 語　テスト 🙂", "word " * 3000, "0"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_matches_the_library(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(docs, path), path).where("doc_id is not null").collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        ids = plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.text == plain.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs.where("doc_id is not null"), path, str(tmp_path / "ids"), files=3)
    start = 0
    for r in sorted(token_files.read_token_files(manifest).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.start, r.n_tokens) == (ids, start, len(ids))
        start += len(ids)


def test_addresses_of_token_files():
    paths = ["/data/a b", "file:/data/x", "file:///data/x", "s3a://bucket/x", "hdfs://host:9000/x"]
    assert [token_files.address(p) for p in paths] == ["file:///data/a b", "file:/data/x", "file:///data/x", "s3://bucket/x", "hdfs://host:9000/x"]


def test_damaged_frame_is_noticed(docs, tmp_path):
    manifest = token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), str(tmp_path / "ids"), files=1)
    path = manifest.first()["path"]
    data = bytearray(open(path, "rb").read())
    data[10] ^= 255
    broken = tmp_path / "broken"
    broken.write_bytes(data)
    with pytest.raises(Exception, match="damaged|decompress"):
        list(token_files.FrameReader(str(broken)).read(range(3)))


def test_exact_copies(docs):
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.copy_groups(docs).collect()}
    assert {(0, 2, 3), (1, 1, 1), (2, 2, 3), (3, 5, 3), (4, 5, 3), (5, 5, 3), (12, 12, 1), (None, None, 1)} <= groups
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    digest = {hashlib.sha256(re.sub(r"\s", "", t or "").encode()).hexdigest() for t in TEXTS if t != TEXTS[10]}
    assert kept.count() == len(digest) + 2


def test_fingerprint_and_links(spark, monkeypatch):
    words = "one two three four".split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(2)]
    assert simhash.fingerprint(b"One two\nTHREE  four", 3) % 2 ** 64 == hashes[0] & hashes[1]
    assert simhash.fingerprint(b" \n", 3) == 0
    values = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 40)
    near = [int(v) ^ (1 << int(b)) ^ (1 << int(c)) for v in values for b, c in ((1, 5), (9, 40), (62, 3))]
    bits = sorted({*map(int, values), *near})
    expected = {frozenset(x for x in bits if bin((x ^ int(v)) % 2 ** 64).count("1") <= 2) for v in values}
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    for posting in (64, 1):  # pair by pair, and through variants
        monkeypatch.setattr(simhash, "PAIRED_POSTING", posting)
        groups = {}
        for r in components.connected_components(simhash.links(frame, 2)).collect():
            groups.setdefault(r.root, set()).add(r.node)
        assert {frozenset(g) for g in groups.values()} == expected


def test_near_duplicates_keep_columns(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 1


def test_language_model_is_a_distribution_over_words(docs):
    rows = hmm.score(docs, F.col("doc_id") != 11).collect()
    assert len(rows) == docs.count()
    assert all(r.score < 0 and r.base_score < 0 and 1 <= r.n_known <= r.n_tokens or not r.n_known for r in rows)
    states = hmm.first_states(np.array([0.5, 0.3, 0.2]))
    total = sum(np.prod(hmm.forward(states, np.array([a, b]), np.array([1, 1]))[2]) for a in range(3) for b in range(3))
    assert total == pytest.approx(1)


def test_toxicity_finds_an_unknown_insult(spark):
    # Made-up labelled chat lines; "grumblo" stands for an insult that no lexicon has.
    rows = [(i, f"you are a grumblo{'st' * (i % 3)} number {i}" if i % 4 == 0 else f"you are a calm line about number {i}",
             int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    lines = [(1, "what a grumblo"), (2, "a calm evening"), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(lines, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[4])


def test_repeated_texts_weigh_like_rows_of_their_own():
    rng = np.random.default_rng(2)
    labels, texts = rng.integers(0, 2, 30).astype(float), rng.integers(1, 9, 30).astype(float)
    votes = (rng.random((30, 4)) < 0.2 + 0.5 * labels[:, None]).astype(float)
    votes = np.hstack([votes, 1 - votes.any(1, keepdims=True)])
    each = np.repeat(np.arange(30), texts.astype(int))
    posterior = toxicity.label_model(votes, labels, texts)
    assert posterior[each] == pytest.approx(toxicity.label_model(votes[each], labels[each], np.ones(len(each))))
    weights, bias = toxicity.fit_linear(votes[:, :4], posterior, texts)
    plain, plain_bias = toxicity.fit_linear(votes[each][:, :4], posterior[each], np.ones(len(each)))
    assert [*weights, bias] == pytest.approx([*plain, plain_bias], abs=1e-4)


def test_votes_outweigh_a_wrong_label():
    # Made-up votes: two reliable voters, and one text with both of them that is labelled clean.
    votes = np.array([[1, 1, 0], [0, 0, 1], [1, 1, 0]], float)
    posterior = toxicity.label_model(votes, np.array([1.0, 0.0, 0.0]), np.array([50.0, 200.0, 1.0]))
    assert posterior[2] > 0.5 > posterior[1]


def test_harmless_uses_of_insults_are_not_toxic(spark):
    # Made-up labelled chat lines: "trash" is in clean ones only, "jerk" in none.
    rows = [(i, f"you are a grumblo number {i}" if i % 4 == 0 else f"you are a {'trash' if i % 8 == 1 else 'bin'} man number {i}",
             int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    lines = spark.createDataFrame([(1, "the trash is full"), (2, "a jerk of the rope"), (3, "what a grumblo")], "doc_id long, text string")
    assert [r.doc_id for r in toxicity.drop_toxic(lines, model).orderBy("doc_id").collect()] == [1, 2]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    points = [[float(x) for x in v] for v in rng.normal(size=(300, 16))]
    points[7] = points[200]
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [1.0] * 3)]
    frame = spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0, k=5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    assert set(found) == {0, 100, 200} and found[200][0] == 7
    hits = 0
    for q, ids in found.items():
        distance = np.linalg.norm(np.array(points) - points[q], axis=1)
        hits += len(set(ids) & {int(i) for i in np.argsort(distance, kind="stable") if i != q and len(ids) == 5} & set(
            np.argsort(distance)[:6].tolist()))
    assert hits >= 0.9 * 15


def test_page_text(spark):
    # Made-up pages of one host with a shared frame.
    page = ("<body><div class='top-menu'>Home</div><div>Daily notes</div><header>Site</header><article><h1>T{0}</h1><p>One &amp;"
            "\n two<p>Same for all</article><div class=comments>nice</div><script>x='</p>'</script><footer>f{0}</footer>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(3)] + [(8, None, None), (9, "u", "<p>bare")]
    texts = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"T{i}\n\nOne & two\n\nSame for all" for i in range(3)} | {8: "", 9: "bare"}


def test_template_text_outside_articles_is_left_out():
    frame = "<body><div>Daily notes</div><div>{}</div>"
    reference = {b.key for b in html_text.blocks(html_text.parse(frame.format("first story")))}
    assert html_text.main_text(frame.format("second story"), reference) == "second story"


def texts_of(spark, pages):
    """The texts of made-up pages of one host, in order."""
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_template_is_what_recurs_on_many_pages(spark):
    first = "<div>Daily notes</div><div><p>Story {0}</p><p>{1}</p></div>"
    other = "<table><tr><td>Old archive<td><p>Entry {0}</table>"
    pages = [first.format(i, "Told twice" if i < 2 else f"End {i}") for i in range(8)] + [other.format(i) for i in range(5)]
    texts = texts_of(spark, [*pages, pages[0], pages[0]])
    assert texts[:3] == ["Story 0\n\nTold twice", "Story 1\n\nTold twice", "Story 2\n\nEnd 2"]
    assert texts[8:] == [f"Entry {i}" for i in range(5)] + texts[:1] * 2


def test_articles_keep_all_they_say(spark):
    page = ("<div>Daily notes</div><div>Lead {0}</div><article id=post-{0}><h1>Soup {0}</h1><h2>Ingredients</h2><p>Leek {0}</p>"
            "<h2>Method</h2><p>Cook it</p></article>")
    assert texts_of(spark, [page.format(i) for i in range(8)]) == [
        f"Lead {i}\n\nSoup {i}\n\nIngredients\n\nLeek {i}\n\nMethod\n\nCook it" for i in range(8)]


def test_recurring_headings_between_varying_texts_stay(spark):
    page = ("<div><b>Daily</b> notes</div><div><h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>Leek {0}<li>Salt</ul><h2>Method</h2>"
            "<p>Cook {0}</p><p>Tell your friends</p></div><div>Since 1999</div>")
    assert texts_of(spark, [page.format(i) for i in range(8)]) == [
        f"Soup {i}\n\nIngredients\n\nLeek {i}\n\nSalt\n\nMethod\n\nCook {i}" for i in range(8)]


def test_only_page_of_a_host_is_its_article(spark):
    assert texts_of(spark, ["<div>Daily notes</div><article><p>Story</article><div>(c) 2024 Daily</div>"]) == ["Story"]


@pytest.mark.parametrize("name", ["ad-slot", "adsbygoogle", "user-comment", "comment-thread", "ad-unit", "google-ads"])
def test_adverts_and_comments_by_name(name):
    assert html_text.main_text(f"<p>Story</p><div class='{name}'>Buy now</div>", set()) == "Story"


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "</p>" * 100_000 + "end", "<form>" * 100_000 + "end", "<form><article>" * 50_000 + "end",
                                  "<p>a<div class=x>" * 60_000])
def test_long_pages_of_open_tags_take_seconds(page):
    start = time.monotonic()
    assert html_text.main_text(page, set()).endswith(("end", "a"))
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar comments-open'>{}", "<body class=sidebar>{}", "<div class='no-sidebar'>{}</div>",
    "<form action=/>{}</form>", "<form><nav>Home</nav>{}</form>", "<div class=widget><article class=social>{}</article></div>",
    "<article>{}</article><div id=comments><article>Nice one</article></div>", "{}<div class='cookie-banner'>We use them</div>",
    "{}<form>Search</form>"])
def test_only_parts_of_a_page_are_furniture(page):
    assert html_text.main_text(page.format("<p>The whole story</p>"), None) == "The whole story"


def test_licenses(spark):
    text = "filler words here. " * 50 + "Released under the MIT License. " + "more words follow. " * 50
    rows = [(1, text), (2, "the license of the MIT released"), (3, None), (4, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.containment) for r in found] == [(1, "MIT", 1.0)]


def test_licenses_by_statement_short_notice_and_full_text(spark):
    header = "modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {}"
    cases = [("This project is licensed under the MIT License", "MIT"), ("All rights reserved.", "All-rights-reserved"),
             ("available under the GNU Lesser General Public License v3.0", "LGPL-3.0"), ("under the ISC license", "ISC"),
             ("subject to and under the Mozilla Public License, v. 2.0", "MPL-2.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
             ("released under CC0", "CC0-1.0"), (header.format("", 2), "GPL-2.0"), (header.format("Lesser ", 3), "LGPL-3.0"),
             ("Shared under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
             ("distributed under the GNU GPL.", "GPL"), ("He came under fire in Boston", None)]
    rows = [(i, f"Some words. {text} More words.") for i, (text, _) in enumerate(cases)]
    full = licenses.known_notices()["MPL-2.0"][-1]
    rows.append((99, full[:9000] + " changed " + full[9000:]))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found if r.doc_id < 99} == {(i, name) for i, (_, name) in enumerate(cases) if name}
    assert "MPL-2.0" in {r.license for r in found if r.doc_id == 99}


@pytest.mark.parametrize("text", ["It builds under Linux and BSD systems.", "It runs under Apache 2 on my server", "This is not released under the GPL.",
                                  "It isn't licensed under the MIT License", "no longer available under CC0"])
def test_no_license_is_stated(text):
    assert licenses.statements(text) == {}


def test_mix_meets_its_targets(spark):
    rows = [(i, "a b c d", "big" if i % 10 else None, "en") for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(frame, {"source": 0.8, "lang": 1.0}, keep=0.5)
    shares = {r[0]: r[1] for r in mixed.groupBy("row.source").agg(F.sum("tokens")).collect()}
    wanted = 0.1 ** 0.8 / (0.1 ** 0.8 + 0.9 ** 0.8)
    assert shares[None] / sum(shares.values()) == pytest.approx(wanted, abs=0.03)
    assert sum(shares.values()) == pytest.approx(6000, rel=0.08)


def test_mix_meets_target_weights_on_every_margin(spark):
    # Each combination of source and language, with its number of documents of four words.
    sizes = {("wiki", "en"): 2000, ("wiki", "ko"): 1500, ("web", "en"): 4000, ("web", "ko"): 1000, ("old", "en"): 500, (None, "en"): 900}
    keys = [key for key, n in sizes.items() for _ in range(n)]
    frame = spark.createDataFrame([(i, "a b c d", *key) for i, key in enumerate(keys)], "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(frame, {"source": {"wiki": 30, "web": 60, None: 10, "absent": 0}, "lang": {"en": 0.6, "ko": 0.4}}, keep=0.4).toPandas()
    rows = mixed["row"].map(lambda r: r.asDict()).tolist()
    for column, wanted in ("source", {"wiki": 0.3, "web": 0.6, None: 0.1}), ("lang", {"en": 0.6, "ko": 0.4}):
        got = [r[column] for r in rows]
        assert {value: got.count(value) / len(got) for value in set(got)} == pytest.approx(wanted, abs=0.03)
    # The same weights by plain raking of a matrix.
    table = np.array([[sizes.get((s, lang), 0) for lang in ("en", "ko")] for s in ("wiki", "web", None)], float)
    raked = table.copy()
    for _ in range(200):
        raked *= (np.array([0.3, 0.6, 0.1]) / raked.sum(1))[:, None]
        raked *= np.array([0.6, 0.4]) / raked.sum(0)
    chance = {(r["source"], r["lang"]): p for r, p in zip(rows, mixed["probability"], strict=True)}
    total = sum(sizes.values()) * 0.4
    for i, source in enumerate(("wiki", "web", None)):
        for j, lang in enumerate(("en", "ko")):
            if table[i, j]:
                assert chance[source, lang] == pytest.approx(raked[i, j] * total / table[i, j], rel=0.02)


def test_mix_warns_of_weights_that_cannot_be_met(spark):
    frame = spark.createDataFrame([(i, "a b", "rare" if i < 10 else "usual") for i in range(1000)], "doc_id long, text string, source string")
    with pytest.warns(UserWarning, match="from their targets"):
        mixing.mix(frame, {"source": {"rare": 0.5, "usual": 0.5}})


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    path = tokenizer_path("byte_bpe_50k.json")
    assert bpe.decode(bpe.encode(docs, path), path).count() == 0
    assert exact_dedup.copy_groups(docs).count() == exact_dedup.drop_copies(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == licenses.find_licenses(docs).count() == 0
    assert hmm.score(docs, F.lit(True)).count() == mixing.mix(docs, {"source": 0.5}).count() == 0
    model = toxicity.fit(docs.withColumn("toxic", F.lit(1)))
    assert toxicity.score(docs, model).count() == 0
    assert html_text.extract_text(docs, "doc_id", "source", "text").count() == 0
    assert neighbours.nearest(docs.selectExpr("doc_id vec_id", "array(1.0D) embedding"), F.lit(True)).count() == 0
    manifest = token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), str(tmp_path / "none"))
    assert token_files.read_token_files(manifest).count() == 0
