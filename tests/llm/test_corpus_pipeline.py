"""Stages of the corpus pipeline on small made-up rows."""

from corpus_pipeline import drop_contaminated


def test_short_benchmark_items_remove_no_document(spark, tmp_path):
    item = "which of these ten words comes last in the given row"
    spark.createDataFrame([(1, "Yes"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes we do"), (2, f"So, {item}?"), (3, "no")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_contaminated(spark, docs, str(tmp_path)).collect()) == [1, 3]
