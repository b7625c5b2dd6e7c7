from collections import Counter, defaultdict

import numpy as np

from starhouse.llm.line_dedup import contains, drop_repeated_lines, insert

from .odd_rows import SHARED, documents, no_documents


def expected(rows, min_docs=3, min_chars=20):
    """Every line compared with every document, in plain Python."""
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or doc == max(d for d in holders[key(x)] if d is not None)]
        out.append((doc, len(lines), len(lines) - len(left), None if text is None else "\n".join(left)))
    return Counter(out)


def result(docs, **options):
    return Counter((r.doc_id, r.lines.n_lines, r.lines.n_dropped, r.lines.text)
                   for r in drop_repeated_lines(docs, **options).collect())


def test_same_as_comparing_all_lines(spark):
    docs = documents(spark)
    assert result(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert drop_repeated_lines(no_documents(spark)).count() == 0


def test_a_full_filter_changes_no_result(spark):
    docs = documents(spark)
    assert result(docs, bits_per_doc=1, max_bits=8) == result(docs)


def test_filter_has_no_false_negatives():
    hashes = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    bits = np.zeros(1 << 13, np.uint8)
    insert(bits, hashes[:2500])
    assert contains(bits, hashes[:2500]).all()
    assert contains(bits, hashes[2500:]).mean() < 0.05


def test_only_the_largest_id_keeps_a_common_line(spark):
    rows = [(i, f"{SHARED}\n{i}") for i in range(50)]
    texts = {r.doc_id: r.lines.text for r in
             drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[49] == f"{SHARED}\n49" and texts[3] == "3"
