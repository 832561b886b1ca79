"""The corpus pipeline from end to end, and co-trained quality scores on held-out documents."""

from __future__ import annotations

import corpus_pipeline
from ledgerlens.llm.cotraining import fit_quality, quality_score_report, score_quality


def test_pipeline_encodes_each_kept_document_once(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    found = corpus_pipeline.run(spark, medium)
    keys = [r.doc_id for r in found.select("doc_id").collect()]
    assert len(keys) == len(set(keys)) > docs.count() / 2
    assert found.join(docs, "doc_id", "left_anti").count() == 0


def test_quality_scores_separate_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where("quality IS NOT NULL")
    rows = quality_score_report(spark, folder).where("held_out").join(labels, "doc_id")
    kept = {int(r.quality): r.share for r in rows.groupBy("quality").agg({"kept": "count", "score": "avg"}).withColumnRenamed("avg(score)", "share").collect()}
    assert kept[1] > 0.8 and kept[0] < 0.5


def test_views_teach_each_other_from_all_documents(spark):
    # Made-up texts: only documents without a label, last by hash of the id, tell what "novel" and "stale" mean.
    ids = [r.id for r in spark.range(3000).orderBy("id").selectExpr("id", "xxhash64(id) AS h").orderBy("h").collect()]
    rows = [(i, f"plain words {k % 7}", "unknown", "en", 20) for k, i in enumerate(ids[:-40])]
    rows += [(i, "novel " * 5 if k % 2 else "stale " * 5, "press" if k % 2 else "spam", "en", 30) for k, i in enumerate(ids[-40:])]
    rows += [(5000 + k, f"text {k % 9} and {k % 11}", "press" if k % 2 else "spam", "en", 30) for k in range(400)]
    # Equal texts count once, so each of these differs.
    docs = spark.createDataFrame([(i, f"{t} n{i}", *more) for i, t, *more in rows], "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(5000 + k, k % 2) for k in range(400)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    new = spark.createDataFrame([(1, "novel novel", "x", "en", 11), (2, "stale stale", "x", "en", 11)], docs.schema)
    text = {r.doc_id: r.score for r in score_quality(new, model).collect()}
    assert text[1] > text[2]


def test_near_copies_keep_unique_texts_of_any_id(spark):
    # Made-up texts; the first and the last two are equal.
    texts = [" ".join(f"{w}{i}" for i in range(30)) for w in "abcd"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[0]), (None, None)]
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (None, None)]))
