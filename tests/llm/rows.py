"""Small tables that the tests build."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    """Alphanumeric words with A-Z in lower case."""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed: int, count: int) -> str:
    """Made-up text of so many words, with some lines and punctuation."""
    chosen = random.Random(seed)
    out = []
    for _ in range(count):
        word = "".join(chosen.choices(["ba", "ké", "lo", "Mi", "nu", "ter", "s"], k=chosen.randint(1, 4)))
        out.append(word + chosen.choices(["", ",", ".", ".\n"], [12, 2, 1, 1])[0])
    return " ".join(out)


#: Null, empty, blank and very long texts, a text repeated under another id and a row repeated whole.
ODD_TEXTS = [(0, None), (1, ""), (2, " \n\t\n "), (3, "word"), (4, "!!! ***"), (5, prose(1, 30_000)), (6, prose(2, 60)), (7, prose(2, 60)), (6, prose(2, 60)), (8, "x\x00y z")]


def documents(spark, rows):
    """Documents with extra columns whose names operators may use themselves."""
    table = [(doc_id, text, "lines", 1, 2.5, b"k") for doc_id, text in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lines string, rows int, score double, findings binary")
