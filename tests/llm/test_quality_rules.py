import re
from collections import Counter

from pyspark.sql import functions as F

from jamtrail.llm.quality_rules import BASE_RULES, failed_rules, keep_good_documents, measures
from rows import ODD_TEXTS, documents, prose

REPEATED = "one two three four five six seven eight nine "
CLEAN = " ".join(f"the {w} of" for w in prose(9, 60).split())
ROWS = [*ODD_TEXTS, (30, REPEATED * 3), (31, prose(4, 50) + " " + REPEATED + prose(5, 60) + " " + REPEATED), (32, CLEAN), (33, CLEAN.replace(" ", "*** ")),
        (34, "a line\n \na line\na line "), (35, "a " * 40), (36, " lead\n")]


def expected(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
    often = Counter(windows)
    repeated = {place for k, window in enumerate(windows) if often[window] > 1 for place in range(k, k + 8)}
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    counts = documents(spark, ROWS).select("doc_id", measures(F.col("text")).alias("m"))
    got = counts.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted((doc_id, *expected(text)) for doc_id, text in ROWS)
    failed = counts.where(F.size(failed_rules(F.col("m"), BASE_RULES)) > 0).collect()
    assert {r.doc_id for r in failed} == {i for i, t in ROWS if expected(t)[0] < 20 or 100 * expected(t)[4] > 30 * expected(t)[0]}


def test_clean_documents_stay(spark):
    docs = documents(spark, ROWS)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert 32 in {r.doc_id for r in kept.collect()}
    assert not {0, 1, 30, 33, 35} & {r.doc_id for r in kept.collect()}
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = keep_good_documents(documents(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
