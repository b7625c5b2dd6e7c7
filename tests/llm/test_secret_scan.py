"""All credentials here are made up for the tests."""

from collections import Counter

from starhouse.llm.secret_scan import document_secrets, find_secrets, mask_secrets, read_ledger, scan_versions

from .odd_rows import documents, no_documents

KEY = "AKIA" + "ABCD1234" * 2
HEX = "0123456789abcdef" * 2


def test_spans_are_in_code_points_and_ordered():
    text = f"é🙂 Token = '{HEX}' then {KEY}; secret: short, PASSWORD:longenough1"
    found = find_secrets(text)
    assert [k for k, *_ in found] == ["assign", "hex", "access", "assign"]
    assert text[found[1][1]:found[1][2]] == HEX and text[found[2][1]:found[2][2]] == KEY
    assert text[found[3][1]:found[3][2]] == "PASSWORD:longenough1"


def test_a_match_that_is_too_short_still_uses_up_its_text():
    assert find_secrets("token=secret:abcdefgh1") == []
    assert find_secrets(None) == [] and find_secrets("") == []


def test_letters_outside_ascii_never_match():
    assert find_secrets("ſecret=abcdefgh12") == []


def test_each_blob_is_scanned_once_and_joined_to_all_paths(spark):
    rows = [(1, f"token={HEX}", 0), (2, f"token={HEX}", 0), (None, f"token={HEX}", 1), (3, None, 1), (3, "clean", 2),
            (2, f"token={HEX}", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, findings int")
    found, ledger = scan_versions(docs)
    assert Counter((r.doc_id, len(r.findings)) for r in found.collect()) == Counter(
        {(1, 2): 1, (2, 2): 2, (None, 2): 1, (3, 0): 2})
    assert ledger.count() == 3

    more = docs.union(spark.createDataFrame([(9, f"new {KEY}", 0)], docs.schema))
    again, fresh = scan_versions(more, ledger=ledger)
    assert fresh.count() == 1  # only the unseen text was read
    assert {r.doc_id: len(r.findings) for r in again.collect()} == {1: 2, 2: 2, None: 2, 3: 0, 9: 1}
    _, rescanned = scan_versions(more, ledger=ledger, rules_version="next")
    assert rescanned.count() == 4


def test_masked_texts_hold_no_secret(spark):
    docs = spark.createDataFrame([(1, f"a token={HEX} b {KEY}"), (2, None), (3, "clean")], "doc_id long, text string")
    found, _ = scan_versions(docs)
    texts = {r.doc_id: r.t for r in found.select("doc_id", mask_secrets(found.text, found.findings).alias("t")).collect()}
    assert texts == {1: "a [SECRET] b [SECRET]", 2: None, 3: "clean"}


def test_odd_rows(spark):
    docs = documents(spark)
    assert scan_versions(docs)[0].count() == docs.count()
    assert scan_versions(no_documents(spark))[0].count() == 0


def test_an_encrypted_key_is_found_whole():
    body = "MIIEabcd+/" * 6
    key = (f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n{body}\n{body}\n")
    end = "-----END RSA PRIVATE KEY-----"
    spans = lambda text: [text[a:b] for kind, a, b in find_secrets(text) if kind == "private_key"]
    assert spans(f"see {key}{end} - and {key}{end}.") == [key + end] * 2
    assert spans(f"cut off: {key}") == [key]
    assert spans(f"{key}- more text") == [key]


def test_later_runs_scan_new_texts_only(spark, tmp_path):
    rows = [(i, f"token={HEX} kept in the ledger {i % 3}") for i in range(6)]
    ledger = lambda: read_ledger(spark).where("size(findings) = 2").join(
        spark.createDataFrame(rows, "id int, text string").selectExpr("sha2(text, 256) blob").distinct(), "blob").count()
    runs = []
    for n in (4, 6, 6):
        spark.createDataFrame(rows[:n], "doc_id long, text string").write.parquet(f"{tmp_path}/{len(runs)}/documents.parquet")
        runs.append(sorted(document_secrets(spark, f"{tmp_path}/{len(runs)}").collect()))
        assert ledger() == 3
    assert [len(r) for r in runs] == [4, 6, 6] and runs[0] == runs[1][:4] and runs[1] == runs[2]
    again = read_ledger(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert scan_versions(docs, ledger=again.union(again))[0].count() == 6
