"""The corpus pipeline keeps clean documents and drops the others."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import documents, sentence


def test_pipeline_drops_what_each_stage_is_for(spark, tmp_path):
    clean = [sentence(i, 50) for i in range(20)]
    near = clean[0].rsplit(" ", 1)[0] + " changed"
    leak = sentence(777, 30)
    texts = [*clean, None, "123", clean[1].replace(" ", "\n") + "  ", near, f"{sentence(5000, 20)} {leak}"]
    documents(spark, texts, ["xx"] * len(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Of document 1 and its copy with more blanks, the longer one stays.
    assert sorted(r.doc_id for r in rows) == [0, *range(2, 20), 22]
    assert all(r.text == texts[r.doc_id] and r.n_tokens > 0 for r in rows)


def test_rows_without_labels_or_ids_of_their_own_stay(spark, tmp_path):
    leak = sentence(777, 30)
    texts = [sentence(i, 50) for i in range(6)]
    ids = [None, None, 1, 1, 2, 3]
    rows = [*zip(ids, texts), (None, texts[0]), (1, leak), (None, leak), (4, "123")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted(
        (str(i), t) for i, t in zip(ids, texts))


def test_the_smallest_id_of_near_duplicates_stays(spark, tmp_path):
    text = sentence(1, 60)
    rows = [(None, text + " a"), (7, text + " b"), (3, text + " c"), (None, sentence(2, 60)),
            (9, sentence(3, 60)), (9, sentence(3, 60) + " d")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    found = corpus_pipeline.near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["3", "9", "None"]
