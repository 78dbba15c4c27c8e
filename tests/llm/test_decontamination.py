import pytest

from jamtrail.llm.decontamination import find_passages, hit_words, remove_contaminated, remove_passages
from rows import ODD_TEXTS, documents, prose, words


def expected(docs, items, window=10):
    runs = {}
    for item_id, text in items:
        own = words(text)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            runs.setdefault(tuple(own[k:k + size]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(run) for run in runs}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in runs:
                    found |= runs[tuple(own[k:k + size])]
                    hit |= set(range(k, k + size))
        out.append((doc_id, len(own), len(hit), tuple(sorted(i for i in found if i is not None))))
    return sorted(out)


ITEMS = [(1, prose(50, 40)), (2, prose(50, 40) + " more"), (3, "Exactly  Three, Words"), (4, None), (5, ""), (None, prose(51, 15)), (1, prose(50, 40))]
PLANTED = [(20, prose(60, 50) + " " + prose(50, 40).upper().replace("É", "é") + " " + prose(61, 50)), (21, "so exactly three words."), (22, "exactly three"),
           (23, prose(51, 15)), (24, prose(62, 80))]


@pytest.mark.parametrize("block_bytes", [8 << 20, 100])
def test_hits_match_a_search_of_every_run(spark, block_bytes):
    rows = ODD_TEXTS + PLANTED
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_passages(documents(spark, rows), items, block_bytes=block_bytes)
    got = found.select("doc_id", "findings.n_words", hit_words(), "findings.items").collect()
    assert sorted((r[0], r[1], r[2], tuple(r[3])) for r in got) == expected(rows, ITEMS)


def test_removal_keeps_clean_documents_and_columns(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, ODD_TEXTS + PLANTED)
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i, _ in ODD_TEXTS] + [22, 24])
    cut = remove_passages(docs, items)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert remove_contaminated(cut, items).count() == docs.count()
    assert {r.text for r in cut.where("doc_id = 21").collect()} == {"so ."}


def test_empty_tables(spark):
    docs, items = documents(spark, ODD_TEXTS), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_passages(docs, items.limit(0)).where("size(findings.runs) > 0").count() == 0
    assert find_passages(docs.limit(0), items).count() == 0
