"""The whole corpus pipeline on a small folder of tables."""

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, three copies, near copies, toxic lines, and rows without text or id."""
    rng = np.random.default_rng(4)
    words = [f"word{i}" for i in range(2000)]
    clean = [" ".join(rng.choice(words, 120)) for _ in range(200)]
    docs = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(clean)]
    docs += [(1000 + i, clean[0].replace(" ", "  "), "en", "s0", None) for i in range(3)]
    long = " ".join(rng.choice(words, 9000))
    docs += [(2000 + i, f"{long} end{i}", "en", "s1", None) for i in range(3)]
    docs += [(3000 + i, f"you are a grumblo number {i}", "en", "s2", None) for i in range(60)]
    docs += [(4000, None, None, None, None), (None, "no id at all", "en", "s0", None)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(d[0], 1, int(d[0] >= 3000)) for d in docs[:200] + docs[206:266]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_does_its_part(spark, folder):
    docs = corpus_pipeline.load(spark, folder, "documents")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.cut_lineage(spark, stage(spark, docs, folder), name.replace(" ", "-"))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or name == "BPE tokens"
    clean, everything = set(range(200)), {*range(200), *range(1000, 1003), *range(2000, 2003), 4000, None}
    toxic, exact, near, mixed, tokens = kept
    assert toxic == everything
    assert exact == everything - {0, 1001, 1002}  # the copy with the most characters stays, of those the first
    assert near == exact - {2001, 2002} and clean - {0} <= near
    assert mixed < near and len(mixed) > len(near) / 3 and tokens == mixed
