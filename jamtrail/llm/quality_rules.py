"""Keeps or rejects documents by a table of thresholds.

All measures are Spark expressions on the text, and the table becomes one
projection: no rule costs a pass of its own and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WHITE = " \t\n\u000b\f\r"
_SPLIT = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for on with as was by at be this from or "
    "le la les de des du et un une que qui en dans pour par sur au pas plus avec "
    "der die das und von mit den ein eine dem ist nicht im zu auf als "
    "el los las y por para con se del no una"
).split()


@dataclass(frozen=True)
class Rule:
    """A document is rejected if ``count``, or its ratio to ``per``, is below ``least`` or above ``most``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


#: Counts are those that ``measures`` returns.
BASE_RULES = (
    Rule("too few words", "n_words", least=20),
    Rule("repeated passages", "n_repeat_words", per="n_words", most=0.3),
)
RULES = (
    Rule("symbols", "n_symbols", per="n_words", most=0.25),
    Rule("stop words", "n_stop_words", per="n_words", least=0.04),
    Rule("repeated lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("word length", "word_chars", per="n_words", least=2, most=20),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(hashes: Column) -> Column:
    """Words within windows of eight that occur twice or more, from the hashes of the words."""
    count = F.size(hashes) - (_WINDOW - 1)
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(_WINDOW))))
    none = F.lit(0).cast("long")

    def repeated_starts(ordered: Column) -> Column:
        """From windows ordered by hash and start, the starts of those with an equal neighbour."""
        same = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1).window == x.window) | (F.get(ordered, i + 1).window == x.window))
        return F.sort_array(same.start)

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda start, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(_WINDOW))))
        return F.aggregate(reach, none, lambda a, b: a + b)

    def count_repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))))
        unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(unique, none).otherwise(_let(_let(ordered, repeated_starts), covered))

    return _let(windows, count_repeats)


def measures(text: Column) -> Column:
    """A struct of counts for each text, all long.

    ``n_words`` are runs of anything but ASCII white space and ``word_chars``
    their characters; ``n_symbols`` counts ``#*$%&|<>``; ``n_lines`` are lines
    with a word and ``n_dup_lines`` those equal to an earlier one;
    ``n_repeat_words`` are words within windows of eight that occur twice or
    more; ``n_stop_words`` are frequent function words.  A null or empty text
    has zeros.
    """
    value = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(value, F.lit(_WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPLIT))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "")

    def by_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _let(F.transform(words, lambda w: F.xxhash64(w)), _repeat_words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))

    def by_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    def together(parts: Column) -> Column:
        return F.struct(
            *(parts.words[name].alias(name) for name in ("n_words", "n_repeat_words", "n_stop_words")),
            *(parts.lines[name].alias(name) for name in ("n_lines", "n_dup_lines")),
            parts.word_chars.alias("word_chars"), parts.n_symbols.alias("n_symbols"))

    return _let(F.struct(
        _let(words, by_words).alias("words"), _let(lines, by_lines).alias("lines"),
        F.length(F.regexp_replace(value, _SPLIT, "")).cast("long").alias("word_chars"),
        F.regexp_count(value, F.lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols")), together)


def failed_rules(counts: Column, rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that reject a document with these counts."""
    def test(rule: Rule) -> Column:
        value = counts[rule.count]
        if rule.per:
            value = F.try_divide(value, counts[rule.per])
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*(test(rule) for rule in rules)))


def keep_good_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns."""
    return docs.where(_let(measures(F.col(text)), lambda counts: F.size(failed_rules(counts, rules)) == 0))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The counts of every document, whether it is kept, and the rules that it fails."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", measures(F.col("text")).alias("counts"))
    counts = F.col("counts")
    base_failed = F.size(failed_rules(counts, BASE_RULES)) > 0
    return docs.select(
        "doc_id", *(counts[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"), (~base_failed & (F.size(failed_rules(counts, RULES)) == 0)).alias("kept"),
        failed_rules(counts, BASE_RULES + RULES).alias("failed_rules"))
