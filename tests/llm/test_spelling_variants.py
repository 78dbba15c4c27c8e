import random
import re
from collections import Counter

from jamtrail.llm import spelling_variants as sv
from rows import ODD_TEXTS, documents


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long))) and len(long) == len(short) + 1


def expected(texts, shortest=6, least=5):
    runs = Counter(w for t in texts for w in re.findall(sv.LETTERS, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in runs.items() if len(w) >= shortest and n >= least}
    out = {}
    for word, n in words.items():
        around = sorted((-m, other) for other, m in words.items() if near(word, other))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        out[word] = (form, n, len(around), words.get(form))

    def root(word):
        return root(out[word][0]) if out[word][0] else word

    return sorted((w, f or "", root(w), n, k, m or 0) for w, (f, n, k, m) in out.items())


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sv, "HELD_WORDS", 50)
    chosen = random.Random(4)
    texts = [text for _, text in ODD_TEXTS]
    for stem in ("llamada", "aaaaaa", "Économie", "straße×÷", "mississippi", "zzzzzzz"):
        spellings = [stem]
        for _ in range(25):
            old, at = chosen.choice(spellings), chosen.randrange(len(stem) - 1)
            spellings.append(old[:at] + chosen.choice(["", old[at:at + 1] * 2, "é", "a", "z"]) + old[at + 1:])
        texts += [" ".join([word] * min(3000, 5 ** chosen.randint(0, 5))) + f" 12{word}_{word.upper()}" for word in spellings]
    docs = documents(spark, enumerate(texts))
    found = sv.spelling_variants(docs).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == expected(texts)
    assert any(r.root != r.form for r in found if r.form), "no form of a form"


def test_equally_common_forms_and_empty_tables(spark):
    docs = documents(spark, [(1, "planet " * 5 + "planex " * 50 + "planez " * 50), (2, None)])
    found = {r.word: r for r in sv.spelling_variants(docs).collect()}
    assert (found["planet"].form, found["planet"].root, found["planex"].form) == ("planex", "planex", None)
    assert sv.spelling_variants(docs.limit(0)).count() == 0
