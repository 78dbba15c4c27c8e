import re

import numpy as np
import pytest

from jamtrail.llm import line_dedup
from jamtrail.llm.line_dedup import CuckooFilter, LineIndex, drop_shared_lines
from rows import ODD_TEXTS, documents, prose

SHARED = "  This Line is shared by some "
ROWS = [*ODD_TEXTS, (10, f"first\n{SHARED}\nlast"), (11, f"{SHARED.lower()}\n\nshort\n{SHARED.strip()}"), (12, "short\n" + prose(3, 20)), (13, SHARED),
        (14, "été été é"), (15, "été été é"), (16, "été été éé"), (17, "ÉTÉ été éé\nété été éé")]


def expected(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    held = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or len(held[key(line)]) < 2 or min(held[key(line)]) == doc_id]
        out.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.text, r.lines.total, r.lines.dropped) for r in df.collect()), key=str)


def test_shared_lines_stay_in_the_first_document(spark):
    assert result(drop_shared_lines(documents(spark, ROWS))) == expected(ROWS)


@pytest.mark.parametrize("shard_lines", [200_000, 1])
def test_deleted_documents_leave_no_trace(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    first, second = [r for r in ROWS if r[0] % 2], [r for r in ROWS if not r[0] % 2]
    index = LineIndex(spark, shards=1)
    index.insert(documents(spark, first))
    index.insert(documents(spark, second))
    assert (index.shards > 1) == (shard_lines == 1)
    assert result(index.deduplicate(documents(spark, ROWS))) == expected(ROWS)
    index.delete(documents(spark, first))
    assert result(index.deduplicate(documents(spark, second))) == expected(second)
    index.insert(documents(spark, first))
    assert result(index.deduplicate(documents(spark, ROWS))) == expected(ROWS)


def test_documents_without_id_and_empty_tables(spark):
    rows = [(None, SHARED), (None, SHARED), (1, SHARED)]
    assert [r[3] for r in result(drop_shared_lines(documents(spark, rows)))] == [0, 0, 0]
    assert drop_shared_lines(documents(spark, rows).limit(0)).count() == 0


def test_filter_never_loses_a_key():
    random = np.random.default_rng(1)
    keys = random.integers(0, 2**64, 30_000, dtype=np.uint64)
    held = CuckooFilter([])
    for part in np.split(keys, [10, 5_000, 20_000]):
        held.add(part)
    assert held.has(keys).all()
    assert held.has(random.integers(0, 2**64, 30_000, dtype=np.uint64)).mean() < 0.01
    held.remove(keys[:15_000])
    held = CuckooFilter(held.to_bytes())
    assert held.has(keys[15_000:]).all()
    assert held.has(keys[:15_000]).mean() < 0.01


def test_only_lines_that_pass_their_filter_are_confirmed(spark):
    rows = [(k, f"{SHARED}\nthis line is number {k}") for k in range(200)]
    index = LineIndex(spark)
    index.insert(documents(spark, rows))
    likely = index._likely_shared(documents(spark, rows))
    assert 200 <= likely.count() <= 210
