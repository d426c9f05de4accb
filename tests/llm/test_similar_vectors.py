"""Near-duplicate vectors against all pairs on made-up vectors."""

import numpy as np

from larkspur.llm import similar_vectors as index
from larkspur.llm.similar_vectors import similar_vectors

ROWS = "vec_id long, embedding array<float>, component_id string"


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(index, "BLOCK", 64)  # several blocks a list
    rng = np.random.default_rng(3)
    bases = rng.normal(size=(40, 16))
    near = [b + rng.normal(size=16) * s for b in bases for s in (0, 0.06, 0.09, 0.12)]
    crowd = [bases[0] + rng.normal(size=16) * 0.05 for _ in range(150)]  # a large group of near copies
    vectors = [[float(np.float32(x)) for x in v] for v in near + crowd + [bases[1]] * 30]
    vectors += [[2 * x for x in vectors[0]], [1e-30 * x for x in vectors[4]], vectors[8][:15]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    padded = np.zeros((len(vectors), 16))
    for k, v in enumerate(vectors):
        padded[k, : len(v)] = np.asarray(v, np.float32)
    units = padded / np.linalg.norm(padded, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    label = np.arange(len(vectors))
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    want = {k: (int(linked[k].sum()) - 1, int(label[k]), int(label[k]) == k) for k in range(len(vectors))}
    want |= {len(vectors) + k: (0, len(vectors) + k, True) for k in range(len(odd))}
    rows = [(k, v, "x") for k, v in enumerate(vectors + odd)] + [(None, vectors[0], "x")]
    found = similar_vectors(spark.createDataFrame(rows, ROWS))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    got = {r["vec_id"]: tuple(r)[1:] for r in found.collect()}
    assert got.pop(None) == (0, None, False)
    assert got == want


def test_without_sound_vectors_nothing_links(spark):
    empty = spark.createDataFrame([], ROWS)
    assert similar_vectors(empty).count() == 0
    rows = spark.createDataFrame([(1, None, "x"), (2, [0.0], "x")], ROWS)
    assert sorted(map(tuple, similar_vectors(rows).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
