import random
import re

import numpy as np
import pytest

from jamtrail.llm import near_duplicates as nd
from rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def pairs_of(text):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[k:k + 2]) for k in range(max(1, len(own) - 1))} if own else set()


def expected(rows, percent=80):
    """Size, smallest linked id and whether it is the row's own, by comparing all pairs."""
    sets, low = [pairs_of(text) for _, text in rows], list(range(len(rows)))

    def root(k):
        while low[k] != k:
            k = low[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low[root(a)] = root(b)
    groups = {}
    for k, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(k), []).append(doc_id)
    ids = {k: min(i for i in held if i is not None) if any(i is not None for i in held) else None for k, held in groups.items()}
    return sorted(((doc_id, len(sets[k]), doc_id if not sets[k] else ids[root(k)]) for k, (doc_id, _) in enumerate(rows)), key=str)


def edited(text, share, seed):
    chosen = random.Random(seed)
    return " ".join(f"w{seed}x{k}" if chosen.random() < share else word for k, word in enumerate(text.split(" ")))


def result(df):
    rows = df.collect()
    assert all(r.kept == (r.id == r.component_id) for r in rows)
    return sorted(((r.id, r.n_grams, r.component_id) for r in rows), key=str)


@pytest.mark.parametrize("block", [1500, 7])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SETS", block)
    base = prose(9, 400)
    rows = [*ODD_TEXTS, (None, base), (None, base), (50, "One two"), (51, "one TWO\n"), (52, "two one"), (53, "a b c d e f g h i j k"), (54, "a b c d e f g h i j k l")]
    # Many copies are alike to some others only, so that stars around single ones miss links.
    rows += [(1000 - k, edited(base, 0.02 + 0.002 * k, k)) for k in range(60)]
    chain = base
    for k in range(30):
        chain = edited(chain, 0.03, 500 + k)
        rows.append((2000 + k, chain))
    assert result(nd.near_duplicates(documents(spark, rows))) == expected(rows)


def test_short_texts(spark):
    chosen = random.Random(1)
    rows = [(k, " ".join("abcd"[chosen.randrange(4)] * chosen.randint(1, 3) for _ in range(chosen.randint(1, 9)))) for k in range(150)]
    assert result(nd.near_duplicates(documents(spark, rows))) == expected(rows)


def test_tables_without_texts(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, " ")])
    assert result(nd.near_duplicates(docs)) == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_stars_bound_the_pairs_of_a_group(spark):
    copies = [(band, b"%04d" % k, 10) for band in range(5) for k in range(300)]
    assert nd._stars(spark.createDataFrame(copies, "band long, grams binary, n_grams long")).count() == 5 * 299


def test_signatures_estimate_the_similarity():
    signer, random_values = nd.Signer(32, 8), np.random.default_rng(3)
    for size in (6, 40, 3000):
        same = []
        for _ in range(60):
            union = random_values.integers(0, 2**64, size, dtype=np.uint64)
            cut = size // 6
            same.append((signer.signature(np.sort(union[cut:])) == signer.signature(np.sort(union[:size - cut]))).mean())
        assert abs(np.mean(same) - (size - 2 * (size // 6)) / size) < 0.08
