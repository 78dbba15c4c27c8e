"""Groups the spelling variants of a corpus's words under their commonest form.

All beginnings of the words are the nodes of a trie, all endings those of a trie
of the reversed words.  Both are numbered.  A word is then a pair of nodes at
each place where it can be cut, and so is a word without one of its characters:

    cut         pla|net  ->  (node of "pla", node of "net")
    skipped     pla(n)et ->  (node of "pla", node of "et")

Two words that skip a character and give the same pair differ by a replaced
character; a skipping word that gives the pair of a cut has one character more.
One join of integer pairs finds exactly the words at a distance of one.  A pair
belongs to few words, one per letter at most, however many words there are.
Only nodes of two or more words can meet, so all others are left out before it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamtrail.llm.tables import stored
from jamtrail.llm.text_batches import text_slices, tidy

#: Letters of Western European languages and the two signs that stand between them.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 6) -> DataFrame:
    """``(word, n)`` for the runs of letters with at least ``shortest`` characters, A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = re.compile(LETTERS), Counter()

        def counted() -> pa.RecordBatch:
            words = [word for word in held if len(word) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([held[word] for word in words], pa.int64())], names=["word", "n"])

        for batch in text_slices(batches, text):
            for own in batch.column(text).cast(pa.binary()).to_pylist():
                # Bytes have only A-Z changed.
                held.update(runs.findall((own or b"").lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    return docs.select(text).mapInArrow(tidy(count), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trie_nodes(cuts: DataFrame, part: str, node: str) -> DataFrame:
    """A number for each distinct ``part`` that two or more words have."""
    shared = cuts.where("whole").groupBy(part).agg(F.count("*").alias("words")).where("words > 1")
    return stored(shared.select(part, F.monotonically_increasing_id().alias(node)), "trie-nodes")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs at a distance of one inserted, deleted or replaced character.

    ``words`` has distinct words and their counts ``n``; each pair comes in both directions.
    """
    size = F.length("word")
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    start, letter = F.substring("word", F.lit(1), F.col("at")), F.col("at") + 1
    cut = places.select("word", "n", F.lit(True).alias("whole"), F.lit(True).alias("first"), start.alias("start"), F.substring("word", letter, size).alias("end"))
    # Skipping any of several equal neighbours gives the same word; the first stands for them all.
    skipped = places.where(F.col("at") < size).select(
        "word", "n", F.lit(False).alias("whole"), ((F.col("at") == 0) | (F.substring("word", letter, F.lit(1)) != F.substring("word", F.col("at"), F.lit(1)))).alias("first"),
        start.alias("start"), F.substring("word", letter + 1, size).alias("end"))
    cuts = stored(cut.union(skipped), "word-cuts")
    starts, ends = _trie_nodes(cuts, "start", "start_node"), _trie_nodes(cuts, "end", "end_node")
    pairs = stored(cuts.join(starts, "start").join(ends, "end").drop("start", "end"), "node-pairs")
    other = pairs.select("start_node", "end_node", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("whole").alias("near_whole"), F.col("first").alias("near_first"))
    replaced = ~F.col("whole") & ~F.col("near_whole")
    longer = (F.col("whole") != F.col("near_whole")) & F.col("first") & F.col("near_first")
    return pairs.join(other, ["start_node", "end_node"]).where((F.col("word") != F.col("near")) & (replaced | longer)).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of each word with a form end."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        # Each round doubles the steps taken at once.
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(onward, "root", "left"), "forms")
        if longer.where("next is not null").isEmpty():
            return steps
        steps = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of letters of at least ``shortest`` characters that occur
    ``least`` times or more, with A-Z in lower case.  ``form`` is the commonest
    word one character away (of equally common ones the first in code-point
    order) if it is at least ``ratio`` times as common, else null; ``root`` is
    where the forms of forms end, the word itself if it has none.  ``n_near``
    counts the words one character away.  Null texts have no words; repeated rows
    count each time.
    """
    if ratio < 2:
        raise ValueError("a form must be more common than the word")
    words = stored(word_counts(docs, text, shortest).where(F.col("n") >= least), "words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    near = stored(best.select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
