import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from jamtrail.llm import packing
from jamtrail.llm.packing import default_tokenizer, pack, plan, tokenized_pieces
from rows import ODD_TEXTS, documents, prose

#: Made up: markup-like strings, apostrophes, composed letters and rare white space.
TRICKY = ["<|endoftext|> a<|ENDOFTEXT|>b", "don't I'LL it's 'tis", "ÀÉß ŸİΣς e\u0301 x\u00a0y\u2003z", "a.b,c!d 12,5 #$%&* …. «x»", "\x00\x01 a\x0bb"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_pieces_hold_the_tokenizers_ids(spark):
    rows = [*{doc_id: (doc_id, text) for doc_id, text in ODD_TEXTS}.values(), *((100 + k, t) for k, t in enumerate(TRICKY))]
    found = {}
    for r in tokenized_pieces(documents(spark, rows), default_tokenizer(), capacity=64).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.start == r.piece * 64 == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert found == {doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for doc_id, text in rows}
    assert tokenized_pieces(documents(spark, rows).limit(0), default_tokenizer()).count() == 0


def test_sequences_are_gapless_and_few(spark):
    lengths = np.minimum(np.random.default_rng(4).geometric(0.01, 3000), 256).tolist() + [1] * 3000 + [256] * 50
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "piece_id long, length long").repartition(7)
    clashing = pieces.selectExpr("*", "'x' AS task", "1 AS rank", "2 AS before", "3.5 AS sequence_id")
    assert pack(clashing, 256).columns == [*pieces.columns, "task", "rank", "before", "sequence_id", "offset"]
    assert pack(clashing, 256).agg({"sequence_id": "max"}).first() == pack(pieces, 256).agg({"sequence_id": "max"}).first()
    rows = pack(pieces, 256).orderBy("sequence_id", "offset").collect()
    assert sorted(r.piece_id for r in rows) == list(range(len(lengths)))
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= -(-sum(lengths) // 256) + 1
    assert pack(pieces.limit(0), 256).count() == 0


def test_packing_leaves_pieces_where_they_lie(spark, monkeypatch):
    pieces = spark.range(400).selectExpr("id AS piece_id", "1 + id * id % 64 AS length").repartition(5, "piece_id")

    def packed():
        out = pack(pieces, 64)
        return sorted(map(tuple, out.collect())), out._jdf.queryExecution().sparkPlan().toString()

    rows, steps = packed()
    assert "BroadcastHashJoin" in steps
    monkeypatch.setattr(packing, "SHARED_COUNTS", 0)
    assert packed()[0] == rows


def test_plan_holds_every_length_once():
    for seed in range(5):
        random = np.random.default_rng(seed)
        counts = random.integers(0, 4, 65) * (random.random(65) < 0.3)
        counts[0] = 0
        held = np.zeros(65, np.int64)
        for pattern, number in plan(counts, 64):
            assert sum(length * often for length, often in pattern) <= 64
            for length, often in pattern:
                held[length] += often * number
        assert (held == counts).all()


def test_prose_fills_its_sequences(spark):
    if "TOKENIZER_DIR" in os.environ:
        docs = documents(spark, [(k, prose(k, 20 + 37 * k % 900)) for k in range(300)])
        packed = pack(tokenized_pieces(docs, default_tokenizer(), 512), 512)
        total, sequences = packed.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
        assert sequences <= 1.02 * total / 512 + 1
