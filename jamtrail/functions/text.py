"""Path, name and missing-value helpers."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamtrail.schemas import MISSING_TOKENS


def glob_to_regex(pattern: str) -> str:
    """Translate a path glob into an anchored regular expression.

    ``*`` and ``?`` stay inside one path segment, ``**`` spans segments
    (``**/`` also matches no folder), ``[...]`` is a character class and
    ``{a,b}`` an alternation.
    """
    out, i, depth = [], 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if pattern.startswith("**/", i):
            out.append("(?:.*/)?")
            i += 3
            continue
        if pattern.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:end]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        elif ch == "{":
            out.append("(?:")
            depth += 1
        elif ch == "}" and depth:
            out.append(")")
            depth -= 1
        elif ch == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def matches_any_glob(path: Column, patterns: Iterable[str]) -> Column:
    """True when the path matches at least one glob; overlapping globs match
    a path once and a glob matching nothing adds nothing."""
    regexes = [glob_to_regex(p) for p in patterns]
    if not regexes:
        return F.lit(False)
    return path.rlike("|".join(f"(?:{r})" for r in regexes))


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column) -> Column:
    """Name of the folder directly holding the file ('' at the top level)."""
    return F.regexp_extract(path, r"(?:^|/)([^/]*)/[^/]*$", 1)


def time_label(name: Column, prefix_len: int = 5, suffix_len: int = 5) -> Column:
    """A file name minus its first ``prefix_len`` and last ``suffix_len`` characters.

    The snapshot tree names files ``<prefix of 5><time label>.json``.
    """
    n = F.length(name)
    return F.when(n >= prefix_len + suffix_len,
                  F.substring(name, F.lit(prefix_len + 1), n - F.lit(prefix_len + suffix_len))
                  ).otherwise(F.lit(""))


def missing_to_null(value: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when a text cell equals (whole, case-sensitive) a missing-value token."""
    return F.when(~value.isin(list(tokens)), value)


def qcol(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces
    (names made from data values, such as one-hot indicators)."""
    return F.col("`" + name.replace("`", "``") + "`")
