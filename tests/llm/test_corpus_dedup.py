"""Repeated strings, line templates and near duplicates against brute force on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from larkspur.llm import similar_documents
from larkspur.llm.line_templates import drop_repeated_lines
from larkspur.llm.repeated_text import remove_repeats, shorter_runs
from larkspur.llm.similar_documents import similar_components

DOCS = "doc_id long, text string, lang string"


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared, other = noise(90), noise(70)
    texts = [noise(40) + shared + noise(30), shared[10:80] + other, noise(20) + other + noise(9) + other, "ab" * 60, "a" * 45, "", None, noise(300)]
    texts += [noise(5) + shared[k : k + 50] + noise(12) for k in range(0, 40, 3)] + [texts[0]]
    length = 40
    encoded = [(t or "").encode() for t in texts]
    counts = {}
    for b in encoded:
        for s in range(len(b) - length + 1):
            counts[b[s : s + length]] = counts.get(b[s : s + length], 0) + 1
    want = []
    for i, b in enumerate(encoded):
        gone = {p for s in range(len(b) - length + 1) if counts[b[s : s + length]] > 1 for p in range(s, s + length)}
        want.append((i, bytes(c for p, c in enumerate(b) if p not in gone)))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    for crowd in (1_000, 4, 0):  # no, some and all cores have their runs cut into shorter ones
        got = remove_repeats(docs, length=length, reach=16, crowd=crowd)
        assert sorted((r["doc_id"], bytes(r["kept"])) for r in got.collect()) == want
    assert remove_repeats(docs.limit(0)).count() == 0


def test_runs_of_a_frequent_string_are_cut_into_few_parts(spark):
    run = spark.createDataFrame([(1, 7, 7, 50, 128, 127, b"a" * 127, b"b" * 127)], "core long, doc long, hash long, begin int, n int, lead int, before binary, after binary")
    parts = sorted((r["begin"], r["n"], r["lead"]) for r in shorter_runs(run, 128, 16).collect())
    assert parts == [(50 + 16 * k, 16, 15) for k in range(8)]  # all 128 windows in eight rows


def test_lines_that_repeat_up_to_a_field_stay_once(spark):
    line = "Served by node {} in 12 ms from the north cache today"
    texts = [f"Own text one.\n{line.format('a1')}", f"{line.format('b77')}\nOwn text two.", "short line\nshort line", "short line", None, "", line.format("c3")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(None, texts[0], None)], DOCS)
    got = {r["doc_id"]: (r["text"], r["n_dropped"], r["lang"]) for r in drop_repeated_lines(docs.filter("doc_id is not null")).collect()}
    assert got == {
        0: (texts[0], 0, "en"), 1: ("Own text two.", 1, "en"), 2: (texts[2], 0, "en"), 3: ("", 1, "en"), 4: (None, 0, "en"), 5: ("", 0, "en"), 6: ("", 1, "en"),
    }
    assert drop_repeated_lines(docs).count() == 8


def test_lines_with_text_of_their_own_stay(spark):
    shared = " ".join(f"w{i}" for i in range(75))
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(25))
    texts = [f"{shared} {own(k)}" for k in range(4)]  # a long common beginning, then other text
    texts += ["The capital city of Spain is Madrid", "The capital city of Spain is large"]  # two documents are no template
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == dict(enumerate(texts))


def test_line_templates_match_brute_force(spark):
    rng = random.Random(11)
    base = [[f"b{k}w{rng.randrange(30)}" for _ in range(n)] for k, n in enumerate((5, 9, 14, 40))]
    texts = []
    for _ in range(40):
        lines = []
        for words in rng.sample(base, 3):
            line = list(words)
            for _ in range(rng.choice([0, 1, 2, 2, 5])):
                line[rng.randrange(3, len(line))] = f"f{rng.randrange(400)}"
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    leaves, seen = {}, {}
    for i, t in enumerate(texts):
        for line in t.split("\n"):
            words = line.split(" ")
            leaves.setdefault((len(words), *(re.sub("[0-9]+", "0", w) for w in words[:3])), []).append((i, line))
            seen.setdefault(line, i)
    gone = {(i, line) for rows in leaves.values() for i, line in rows if i > seen[line]}
    for rows in leaves.values():
        columns = [Counter(tokens).most_common(2) for tokens in zip(*(line.split(" ") for _, line in rows))]
        assert all(len(c) == 1 or c[0][1] > c[1][1] for c in columns)  # no ties, so the template is certain
        follow = []
        for i, line in rows:
            marks = "".join("01"[w != c[0][0]] for w, c in zip(line.split(" "), columns))
            if 4 * marks.count("1") <= len(marks) and "111" not in marks:
                follow.append((i, line))
        if len({i for i, _ in follow}) >= 3:
            gone |= {(i, line) for i, line in follow if i > min(follow)[0]}
    want = {i: "\n".join(line for line in t.split("\n") if (i, line) not in gone) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_dropped int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_dropped"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    named = docs.selectExpr("concat('page-', doc_id) AS doc_id", "text")
    assert sum(r["n_dropped"] for r in drop_repeated_lines(named).collect()) == len(gone)


def test_short_lines_go_by_their_exact_text(spark):
    texts = ["One text.\n\nAll rights reserved.\nPage 1", "Another.\n\nAll rights reserved.\nPage 2", "All rights reserved."]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    got = sorted((r["doc_id"], r["text"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, texts[0], 0), (1, "Another.\n\nPage 2", 1), (2, "", 1)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 90]))] for _ in range(12)]
    texts = []
    for words in base:
        for edits in range(5):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(changed))
    texts += ["One", "one", "one two", "", None, texts[0].upper()]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(None, "one", None)], DOCS)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_components(docs).collect()}
    assert got == {**{i: (len(s), label[i]) for i, s in enumerate(sets)}, None: (1, None)}
    assert len(set(label)) < len(texts)


def test_similar_sets_share_a_part_and_others_do_not():
    rng = np.random.default_rng(8)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    for percent in (80, 90):
        apart = 0
        for n in [1, 2, 3, 5, 8, 9, 10, 13, 20, 33, 50, 75, 76, 100, 170, 256, 400, 1000] * 20:
            a = np.unique(draw(n))
            gone = rng.integers(0, n * (100 - percent) // 100 + 1)
            more = (n - gone) * 100 // percent - n  # the most that keeps the sets similar
            b = np.unique(np.r_[a[gone:], draw(max(0, more))])
            assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
            parts = similar_documents.part_signatures(a, percent)
            assert len(np.intersect1d(parts, similar_documents.part_signatures(b, percent)))
            apart += len(np.intersect1d(parts, similar_documents.part_signatures(np.unique(draw(n)), percent))) > 0
        assert apart <= 3  # of 360 unrelated pairs


def test_long_sets_with_a_few_common_shingles_share_no_part():
    rng = np.random.default_rng(8)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    common = draw(5)
    parts = [np.unique(similar_documents.part_signatures(np.unique(np.r_[common, draw(1000)]), 80)) for _ in range(200)]
    assert len(np.unique(np.concatenate(parts))) == sum(map(len, parts))


@pytest.mark.parametrize("bound, size", [("SHINGLES_PER_BLOCK", 150), ("SETS_PER_BLOCK", 3)])
def test_near_duplicates_are_found_across_blocks(spark, monkeypatch, bound, size):
    monkeypatch.setattr(similar_documents, bound, size)  # some copies a block
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words, f"end{k}"]) for k in range(12)] + ["a text of its own"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    assert {r["doc_id"]: r["component_id"] for r in similar_components(docs).collect()} == {**dict.fromkeys(range(12), 0), 12: 12}
