"""The corpus pipeline: every stage's effect, on the small tables and on odd rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = docs.count()
        assert name == "packing" or docs.columns == columns
        if name == "quality":
            good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
            lost = good.join(docs, "doc_id", "left_anti").count()
            assert lost <= 0.02 * good.count()
        if name == "repeated passages":
            assert docs.where(F.length("text") != F.col("n_chars")).isEmpty()
    counts = list(kept.values())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[2] > 500
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_run_takes_odd_rows(spark, tmp_path):
    rows = [(1, None, "en"), (2, "", "en"), (3, "the cat sat on the mat " * 9, "en"), (4, "12", None),
            (5, "the cat sat on the mat " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "*", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
        F.lit(1).alias("score"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(3, 1), (2, 0)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] in ([3], [])


def test_each_text_of_a_shared_id_is_judged_on_its_own(spark):
    first, second = "one two three four five six seven " * 3, "a quite different text that stands alone here"
    rows = [(1, first, 1), (2, first, 2), (2, second, 3), (2, second, 3), (None, second + " too", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, second + " too"), (1, first), (2, second)]
    assert kept[0].asDict().keys() == {"doc_id", "text", "key"}


def test_texts_in_a_language_without_labels_go(spark):
    english = "All human beings are born free and equal in dignity and rights. "
    spanish = "Todos los seres humanos nacen libres e iguales en dignidad y derechos. "
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. "
    rows = [(1, english, "en"), (2, spanish, "es"), (3, finnish, None), (4, "born free and equal", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 4]


def test_stages_take_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0, name
