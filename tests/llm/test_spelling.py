"""Spelling variants against all pairs of made-up words."""

import random

from pyspark.sql import functions as F

from larkspur.llm import spelling
from larkspur.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, length, least):
    known = {w: n for w, n in counts.items() if w is not None and len(w) >= length and n >= least}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        if best is not None and known[best] >= 2 * known[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), known[w], len(near[w]), known.get(form.get(w))) for w in known}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", 256)  # several blocks a group
    monkeypatch.setattr(spelling, "TILE", 16)
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([4, 5, 5, 6, 7]))) for _ in range(500)}
    counts = {w: rng.choice([1, 2, 3, 4, 7, 9, 20, 50]) for w in sorted(words)}
    counts |= {"a" * 300: 9, "a" * 299 + "b": 3, "a" * 299: 4, "abc\U0001f600de": 3, "abcde": 12, None: 5, "": 4}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, form string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = {r["word"]: tuple(r)[1:] for r in found.collect()}
    assert got == expected(counts, 5, 3)
    assert any(root != form for form, root, *_ in got.values() if form)


def test_no_words_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    df = spark.createDataFrame([("Zoë's CAFÉ-bar 12x",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(letter_runs(F.col("text"))).collect()] == [["zoë", "s", "cafÉ", "bar", "x"], [], []]
