from collections import Counter

from starhouse.llm.quality_rules import judge_documents, measure, repeated_words

from .odd_rows import PROSE, TEXTS, documents, no_documents


def test_repeated_words_count_each_position_once():
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words(b"a b c d e".split()) == 0
    assert repeated_words([]) == 0


def test_measures_of_a_text_worked_out_by_hand():
    words, chars, symbols, dup_lines, repeats, lines = measure("Ab c# \x0b|d\n\nAb c# \x0b|d\n \nAb c#")
    assert (words, chars, symbols, dup_lines, lines) == (8, 16, 5, 1, 3)
    assert repeats == 8  # all three rotations of "Ab c# |d" occur twice


def test_every_row_is_judged_and_columns_stay(spark):
    docs = documents(spark)
    rows = judge_documents(docs).collect()
    assert Counter((r.doc_id, r.text, r.source, r.n_words) for r in rows) == Counter(map(tuple, docs.collect()))
    kept = {r.doc_id: r.quality.kept for r in rows}
    assert kept[8] and not kept[0] and not kept[5] and not kept[16]
    assert all(r.quality.n_words == len((r.text or "").encode().split()) for r in rows)
    assert judge_documents(no_documents(spark)).count() == 0


def test_a_bad_host_tips_the_scale_for_soft_failures_only(spark):
    junk = " ".join(f"word{i} *" if i % 6 == 0 else f"word{i}" for i in range(90))  # a sixth of the words are symbols
    clean = " ".join(f"text{i}" for i in range(80))
    rows = [(i, f"{junk} {i}", "bad") for i in range(40)] + [(100, clean, "bad"), (101, junk, "good")]
    rows += [(200 + i, f"{clean} {i}", "good") for i in range(40)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id: r.quality.kept for r in judged.collect()}
    assert not any(kept[i] for i in range(40))
    assert kept[100] and kept[101] and all(kept[200 + i] for i in range(40))
    assert PROSE in TEXTS


def test_a_host_is_held_against_the_other_hosts(spark):
    clean = " ".join(f"text{i}" for i in range(80))
    junk = " ".join(w if i % 7 else f"{w} *" for i, w in enumerate(clean.split()))  # over a tenth of the words are symbols
    fails = {"h0": 45, "h1": 30} | {f"h{i}": 10 for i in range(2, 12)}
    rows = [(h, int(i < n), junk if i < n else clean) for h, n in fails.items() for i in range(100)] * 3
    judged = judge_documents(spark.createDataFrame(rows, "source string, soft int, text string"))
    kept = Counter((r.source, r.soft) for r in judged.where("quality.kept").collect())
    assert kept == {(h, 0): 300 - 3 * n for h, n in fails.items()} | {(h, 1): 30 for h, n in fails.items() if n == 10}


def test_the_record_of_a_host_decides_borderline_documents(spark):
    clean = " ".join(f"text{i}" for i in range(80))
    border = "\n".join(["extraordinarylongword otherlongwordswithoutend " * 3] * 2 + [" ".join(f"quiteoutstandinglylongword{i}" for i in range(60))])
    for failures, kept in ((30, True), (70, False)):  # of 500 documents each
        rows = [(host, int(i < n), border if i < n else f"{clean} {i}") for host, n in (("own", failures), ("other", 50)) for i in range(500)]
        judged = judge_documents(spark.createDataFrame(rows, "source string, soft int, text string")).where("source = 'own'").collect()
        assert {r.quality.soft_failures for r in judged if r.soft} == {2}
        assert {r.quality.kept for r in judged if r.soft} == {kept} and all(r.quality.kept for r in judged if not r.soft)
