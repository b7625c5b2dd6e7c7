"""The credential is made up for the test."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES

from .odd_rows import PROSE, documents


def test_every_stage_takes_odd_rows(spark, tmp_path):
    secret = spark.createDataFrame([(500, f"token=abcdefgh12345678 {PROSE[::-1]}", None, "own")], documents(spark).schema)
    docs = documents(spark).union(secret).selectExpr("*", "char_length(text) n_chars")
    columns = docs.columns
    for at, (name, stage) in enumerate(STAGES):
        path = f"{tmp_path}/{at}"
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        if at < len(STAGES) - 1:
            assert docs.columns == columns, name
        if at == 3:
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert 8 in texts and not {0, 5, 9} & texts.keys()
            assert texts[500].startswith("[SECRET] ")
    assert {r.doc_id for r in docs.collect()} == texts.keys()


def test_stages_pass_columns_with_any_names_through(spark):
    names = ["_host", "host", "record", "doc", "drop", "_version", "at", "blob", "spans", "rows", "_found"]
    docs = documents(spark).select("doc_id", "text", "source", *(F.col("doc_id").alias(n) for n in names))
    for _, stage in STAGES[:4]:
        got = stage(spark, docs, "").collect()
        assert got and all(r[n] == r.doc_id for r in got for n in names)
