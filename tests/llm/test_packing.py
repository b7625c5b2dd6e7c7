import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starhouse.llm.packing import cut, pack, plan_rows

from .odd_rows import documents, no_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cut_pieces_add_up_and_fill_their_share():
    for n in [*range(0, 5000, 7), 100_000]:
        pieces = cut(n, 2048)
        assert sum(pieces) == n and len(pieces) <= n // 2048 + 5
        assert all(2048 % p <= 64 for p in pieces)


def test_every_place_beyond_full_rows_is_planned_once():
    counts = {1: 5, 30: 70, 682: 4, 1024: 3, 2048: 2}
    full, rest = plan_rows(counts, 2048)
    assert {length: whole for length, whole, _ in full} == {1: 0, 30: 68, 682: 3, 1024: 2, 2048: 2}
    fill = defaultdict(int)
    for length, _, row, offset in rest:
        assert fill[row] == offset
        fill[row] += length
    assert len(rest) == 5 + 2 + 1 + 1 and max(fill.values()) <= 2048


def check(rows, texts, size):
    library = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id][r.start] = bytes(r.ids)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        ids = b"".join(by_doc[doc][s] for s in sorted(by_doc[doc]))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return sum(length for parts in by_sequence.values() for _, length in parts) / size / len(by_sequence)


def test_all_ids_lie_in_exactly_one_piece(spark):
    docs = documents(spark, repeat_rows=False)
    filled = check(pack(docs, FILE).collect(), {r.doc_id: r.text for r in docs.collect()}, 2048)
    assert filled > 0.9
    assert pack(no_documents(spark), FILE).count() == 0


def test_repeated_rows_are_packed_each(spark):
    docs = documents(spark)
    assert pack(docs, FILE, keep_ids=False).where("start = 0").count() == docs.count()
