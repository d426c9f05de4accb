"""Piece encoding against the tokenizer's own ids and exact round trips and exact top-k against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from larkspur.llm.pieces import Vocabulary, decode_pieces, encode_pieces, model_path
from larkspur.llm.topk import exact_top_k, quantized


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(model_path())


def test_round_trip_and_chunks_score_alike(spark, vocabulary):
    texts = ["Hello  world,\tan\n\n ünïcode 𝄞 ▁sign\x00", "", None, " lead", "international" * 40, "the cat sat on the mat " * 60, "a_b_c __x " * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece_no string")
    score = {i: s for i, s in vocabulary.scores.values()}
    total = lambda ids: sum(score.get(i, 0) for i in ids or [])
    whole = {r["doc_id"]: r for r in encode_pieces(docs, vocabulary).withColumn("back", decode_pieces(F.col("piece_ids"), vocabulary)).collect()}
    cut = {r["doc_id"]: r for r in encode_pieces(docs, vocabulary, giant=60, chunk=32).withColumn("back", decode_pieces(F.col("piece_ids"), vocabulary)).collect()}
    for i, t in enumerate(texts):
        assert whole[i]["back"] == cut[i]["back"] == t
        assert total(whole[i]["piece_ids"]) == total(cut[i]["piece_ids"])


def test_ids_equal_the_tokenizers_own(spark, vocabulary):
    # made-up texts, some of them odd on purpose
    texts = [
        "the", "The quick brown fox jumps over the lazy dog, although nobody had asked for it.", "", " ", "   a    b\t\n\n  c ",
        "ünïcode 𝄞 梦想 是 δοκιμή x_y __init__(self) -> None: 3.14159", "a" * 300, "internationalisation" * 30,
        "Zx8Jw5Kp4Vw9Jt2Rb8Lm5qQ" * 9, "such words stand in many lines, " * 40, " " * 99,
    ]
    own = SentencePieceProcessor(model_file=model_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [own.encode(t) for t in texts]
    for giant in (1 << 16, 60):
        got = {r["doc_id"]: r["piece_ids"] for r in encode_pieces(docs, vocabulary, giant=giant, chunk=32).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_top_k_with_ties_odd_rows_and_few_candidates(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 16]) for i in range(90)]
    odd = [(100, None), (120, [1.0, None]), (140, [float("nan")]), (160, [float("inf")]), (None, [1.0])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    got = exact_top_k(data.filter("vec_id % 20 = 0"), data, 7)
    want = []
    for q, v in rows[::20]:
        scores = sorted((-int(np.floor(64 * np.array(v)) @ np.floor(64 * np.array(w))), i) for i, w in rows if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == want
    few = data.filter("vec_id < 3")
    assert exact_top_k(few, few, 7).count() == 6
    assert exact_top_k(few.limit(0), few, 7).count() == 0
