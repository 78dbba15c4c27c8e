import random
import re

import numpy as np
import pyarrow as pa

from jamtrail.llm.periodic_runs import find_runs, run_digest, with_periodic_runs
from jamtrail.llm.text_batches import SPACED, Words
from rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(own, shortest=12):
    """All runs of a list of words, by trying every period at every place."""
    runs = {}
    for period in range(1, len(own) // 2 + 1):
        start = 0
        while start + period < len(own):
            stop = start
            while stop + period < len(own) and own[stop] == own[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(shortest, 2 * period):
                runs.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapsed(own, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(own) if k not in gone)


def texts():
    chosen = random.Random(5)
    fibonacci, thue = ["a", "a b"], "a"
    while len(fibonacci[-1]) < 900:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    for _ in range(9):
        thue += thue.translate(str.maketrans("ab", "ba"))
    out = [fibonacci[-1], " ".join(thue), "x " * 700, "x y " * 300 + "x", ("a " * 23 + "b ") * 9, ("a b " * 10 + "a ") * 2]
    for _ in range(150):
        letters = chosen.choice(["ab", "abc", "abcdefgh"])
        own = chosen.choices(letters, k=chosen.randint(1, 30))
        own = own[:chosen.randint(0, 9)] + own * chosen.randint(1, 6) + chosen.choices(letters, k=chosen.randint(0, 40)) + own * 2
        out.append(" ".join(own))
    return out


def test_runs_match_a_search_of_all_periods():
    held = texts()
    words = Words(pa.array(held), SPACED)
    found = find_runs(words, 12)
    for k, text in enumerate(held):
        own = [(start - words.bounds[k], length, period) for start, length, period in found.tolist() if words.bounds[k] <= start < words.bounds[k + 1]]
        assert own == expected(WORD.findall(text)), text


def test_shorter_runs():
    for shortest in (2, 5, 7):
        for text in texts()[6:60]:
            assert find_runs(Words(pa.array([text]), SPACED), shortest).tolist() == [list(r) for r in expected(text.split(), shortest)]


def test_work_on_one_word_over_and_over_stays_small():
    size = 200_000
    assert find_runs(Words(pa.array(["la " * size]), SPACED), 12).tolist() == [[0, size, 1]]


def test_long_regular_text_without_long_runs():
    """Such a text makes hashes modulo a power of two collide."""
    bits = np.array([bin(k).count("1") % 2 for k in range(1 << 14)])
    runs = find_runs(Words(pa.array([" ".join("ab"[b] for b in bits)]), SPACED), 12)
    assert (runs[:, 1] <= 2 * runs[:, 2]).all()
    for start, length, period in runs[::97].tolist():
        assert (bits[start:start + length - period] == bits[start + period:start + length]).all()


def test_documents_with_odd_rows(spark):
    rows = [*ODD_TEXTS, (20, "one two\tthree\n" * 5 + "\x00 é"), (21, "one two three " * 5), (21, "one two three " * 5), (None, "z " * 12)]
    docs = documents(spark, rows).withColumnRenamed("lines", "repeats")
    found = with_periodic_runs(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    result = sorted((str(r.doc_id), [tuple(x) for x in r.repeats.runs], r.repeats.collapsed) for r in found.collect())
    wanted = []
    for doc_id, text in rows:
        own = WORD.findall(text or "")
        runs = expected(own) if len(own) < 1000 else []
        wanted.append((str(doc_id), runs, collapsed(own, runs)))
    assert result == sorted(wanted)
    assert with_periodic_runs(docs.limit(0)).count() == 0


def test_digest_tells_the_longest_run(spark):
    rows = [(1, "a b c " * 5 + "x " + "a b " * 7 + "a"), (2, None), (3, "no run")]
    found = {r.doc_id: r for r in run_digest(documents(spark, rows)).collect()}
    assert tuple(found[1])[1:6] == (2, 0, 15, 3, 5000)
    assert found[2].n_runs == 0 and found[2].start is None and found[2].exponent_milli is None
    assert found[2].runs_sha256 == found[3].runs_sha256
