"""Stages of the corpus pipeline on rows that share an id."""

from collections import Counter

import corpus_pipeline


def test_rows_with_one_id_are_judged_apart(spark, scratch):
    question = "what is the name of the third planet from our sun today"
    one, other = "one text that stands here several times over", "quite another text under the same old number"
    rows = [(1, one), (1, one), (1, other), (2, one), (None, one), (3, question), (3, "clean"), (4, None), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")

    def kept(stage):
        return Counter(tuple(row) for row in stage(spark, docs, scratch).collect())

    assert kept(corpus_pipeline.one_of_each) == Counter([(1, one), (1, other), *rows[5:]])
    assert kept(corpus_pipeline.without_benchmarks) == Counter(row for row in rows if row[1] != question)


def test_bad_text_does_not_drop_a_good_one_with_its_id(spark, sf001, scratch):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {row.doc_id for row in corpus_pipeline.good_quality(spark, docs, sf001).select("doc_id").collect()}
    # One without a label, which would teach that the bad text is good.
    good = next(row for row in docs.join(labels, "doc_id", "left_anti").collect() if row.doc_id in kept)
    bad = next(row.text for row in docs.join(labels.filter("quality = 0"), "doc_id").collect() if row.doc_id not in kept)
    both = docs.union(docs.filter(docs.doc_id == good.doc_id).replace(good.text, bad, "text"))
    both.write.parquet(f"{scratch}/both.parquet")
    found = corpus_pipeline.good_quality(spark, spark.read.parquet(f"{scratch}/both.parquet"), sf001)
    assert found.filter(found.doc_id == good.doc_id).select("text").collect() == [(good.text,)]
