from pyspark.sql import functions as F

from starhouse.llm.merkle import compare_with_edits, edited_paragraphs, fingerprint, likeness, tree

from .odd_rows import PROSE, documents, no_documents


def test_edited_texts_follow_the_next_document(spark):
    docs = documents(spark, repeat_rows=False)
    rows = {r.doc: r for r in compare_with_edits(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, key=lambda d: -1 if d is None else d, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        half = len(texts[doc]) // 2
        assert rows[doc].edited == texts[doc][:len(texts[doc]) - half] + texts[after][:half]
        assert rows[doc].n_chars == len(texts[doc])
        assert 0 <= rows[doc].near_edited <= 1 and 0 <= rows[doc].near_next <= 1
    assert rows[9].fingerprint == rows[8].fingerprint != rows[10].fingerprint
    assert rows[9].near_next == 1 and rows[10].near_next > 0.9
    assert rows[8].near_edited > 0.4 > rows[8].near_next


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark)
    assert compare_with_edits(docs).count() == docs.count()
    assert compare_with_edits(no_documents(spark)).count() == 0


def test_edits_are_located_by_paragraph(spark):
    lines = [f"{i} {PROSE}" for i in range(40)]
    other = [*lines]
    other[3], other[39] = "changed", other[39] + "."
    frame = spark.createDataFrame([("\n".join(lines), "\n".join(other)), ("a\nb", "a"), ("same", "same")], "a string, b string")
    a, b = tree(F.col("a")), tree(F.col("b"))
    rows = frame.select(edited_paragraphs(a, b).alias("at"), likeness(fingerprint(a), fingerprint(b)).alias("near")).collect()
    assert [r["at"] for r in rows] == [[3, 39], [1], []]
    assert rows[0].near > 0.9 and rows[2].near == 1
