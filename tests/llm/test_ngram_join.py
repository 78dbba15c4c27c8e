import random
from collections import Counter

import numpy as np

from jamtrail.llm import ngram_join
from jamtrail.llm.ngram_join import choose_bands, drop_near_copies, similar_texts
from jamtrail.llm.tables import connected_components
from rows import ODD_TEXTS, documents, prose, words


def changed(text, edits, seed):
    """``text`` with some words replaced."""
    own, chosen = text.split(" "), random.Random(seed)
    for place in chosen.sample(range(len(own)), edits):
        own[place] = f"edit{seed}{place}"
    return " ".join(own)


LONG = prose(7, 300)
ROWS = [*ODD_TEXTS, *((100 + k, changed(LONG, k % 7, k)) for k in range(40)), (200, LONG), (201, LONG.upper().replace("É", "é")), (202, prose(8, 200)), (203, "One two."), (204, "one TWO")]


def expected(rows):
    """Number of links and smallest id of the group for each row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        own = words(text)
        size = min(5, len(own))
        sets.append({tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set())
    group, links = list(range(len(rows))), Counter()

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                links.update((a, b))
                group[root(a)] = root(b)
    low = {}
    for k, (doc_id, _) in enumerate(rows):
        low[root(k)] = min(low.get(root(k), doc_id), doc_id)
    return sorted((doc_id, low[root(k)], links[k]) for k, (doc_id, _) in enumerate(rows)), len(low)


def test_links_and_groups_match_all_pairs(spark):
    found = similar_texts(documents(spark, ROWS))
    assert sorted((r.id, r.group_id, r.n_links) for r in found.collect()) == expected(ROWS)[0]


def test_large_clusters_are_cut_without_loss(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 6)
    found = similar_texts(documents(spark, ROWS))
    assert sorted((r.id, r.group_id, r.n_links) for r in found.collect()) == expected(ROWS)[0]


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ROWS)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == expected(ROWS)[1]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_ids_may_be_null(spark):
    rows = [(None, LONG), (None, LONG), (3, LONG), (None, None)]
    assert sorted(r.n_links for r in similar_texts(documents(spark, rows)).collect()) == [0, 2, 2, 2]
    assert drop_near_copies(documents(spark, rows)).count() == 2


def test_bands_reach_the_recall():
    for recall in (0.9, 0.998):
        bands, rows = choose_bands(0.8, recall, 128)
        assert bands * rows <= 128 and 1 - (1 - 0.8 ** rows) ** bands >= recall


def test_components_of_a_long_chain_and_a_star(spark):
    order = np.random.default_rng(2).permutation(60).tolist()
    edges = [*zip(order[:40], order[1:40], strict=False), *((99, n) for n in range(100, 140))]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    low = min(order[:40])
    assert found == {**{n: low for n in order[:40] if n != low}, **{n: 99 for n in range(100, 140)}}
