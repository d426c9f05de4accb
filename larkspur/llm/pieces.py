"""SentencePiece encoding and decoding of whole texts, however long.

A text starts as single characters, and neighbours merge in the order that the
model learned: always the pair whose union ranks highest, the leftmost first.
No merge reaches over a place that no piece spans, such as the start of a word,
so words are solved one by one, and giant texts are cut there and spread.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larkspur.llm.batches import use_short_batches
from larkspur.sources.tables import read_table

SPACE = "▁"
#: Stands for a SPACE sign that the text itself holds; such a sign is spelled in bytes.
SIGN = "\ufdd0"
GIANT_CHARS = 1 << 16
MOST_SOLVED = 600_000  # words that a worker remembers
CHUNK_CHARS = 1 << 14
#: Stretches that begin at a run of spaces; and finer ones, which also part punctuation and other signs
#: from letters and digits, but for stretches with an underscore, since pieces join it to either.
_SPACED = re.compile(f"{SPACE}*[^{SPACE}]*")
_SIGNS = r"\x00-/:-@\[-`{-\xbf\u2000-\u2580\u2582-\u2bff\u3000-\u303f\uff00-\uffef"
_ALIKE = re.compile(rf"{SPACE}*(?:[^{SPACE}_]*_[^{SPACE}]*|[^{SPACE}{_SIGNS}]+|[{_SIGNS}]*)")


class Vocabulary:
    """Pieces with ids and scores; a character without a piece is spelled as its UTF-8 bytes.

    No piece may hold a space after another character: no merge then crosses
    the start of a run of spaces, and words can be solved one by one. Where no
    piece mixes letters with other signs, words end there too.
    """

    def __init__(self, scores: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.scores, self.byte_ids = scores, byte_ids
        self.text = {i: p.replace(SPACE, " ").encode() for p, (i, _) in scores.items()}
        self.text |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        order = {score: rank for rank, score in enumerate(sorted({s for _, s in scores.values()}, reverse=True))}
        #: Pieces that a merge can make, the first to merge at 0; equal scores share a rank.
        self.ranks = {p: order[s] for p, (_, s) in scores.items() if len(p) > 1}
        self.sizes = max(map(len, scores), default=1) + 1
        #: Neighbouring characters that stand together in some piece.
        self.joined = {p[i : i + 2] for p in self.ranks for i in range(len(p) - 1)}
        self.words = _ALIKE if all(_ALIKE.fullmatch(p) for p in scores) else _SPACED
        self.solved: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file that has byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scores, byte_ids = {}, []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                byte_ids.append(i)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[model.id_to_piece(i)] = (i, model.get_score(i))
        return cls(scores, byte_ids)

    def merge(self, s: str) -> bytes:
        """Ids (32-bit) of the pieces that ``s`` merges into."""
        n, sizes, rank_of = len(s), self.sizes, self.ranks.get
        # the symbol that starts at a place: its length, 0 once it is merged into another, and the start of the one before
        size, before = array("i", [1]) * n, array("i", range(-1, n - 1))
        # rank, place and length of a possible merge in one number, which sorts like the three
        queue = [(r * n + i) * sizes + 2 for i in range(n - 1) if (r := rank_of(s[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            place, length = divmod(heappop(queue), sizes)
            at = place % n
            right, end = at + size[at], at + length
            if right == at or right >= end or right + size[right] != end:
                continue  # one of the two has merged with another since
            size[at], size[right] = length, 0
            if end < n:
                before[end] = at
                rank = rank_of(s[at : end + size[end]])
                if rank is not None:
                    heappush(queue, (rank * n + at) * sizes + length + size[end])
            if at:
                start = before[at]
                rank = rank_of(s[start:end])
                if rank is not None:
                    heappush(queue, (rank * n + start) * sizes + end - start)
        ids, at = array("i"), 0
        while at < n:
            piece = s[at : at + size[at]]
            known = self.scores.get(piece)
            if known:
                ids.append(known[0])
            else:
                ids.extend(self.byte_ids[b] for b in piece.replace(SIGN, SPACE).encode())
            at += size[at]
        return ids.tobytes()

    def stretches(self, escaped: str) -> Iterator[str]:
        """The text in parts that no piece reaches over; long words are also cut between characters that no piece joins."""
        for word in self.words.findall(escaped):
            if len(word) < 64:
                yield word
                continue
            begin = 0
            for i in range(1, len(word)):
                if word[i - 1 : i + 1] not in self.joined:
                    yield word[begin:i]
                    begin = i
            yield word[begin:]

    def encode(self, escaped: str) -> bytes:
        """Ids of a text whose spaces are escaped; solved words are remembered, up to a bound."""
        solved, out = self.solved, []
        if len(solved) > MOST_SOLVED:
            solved.clear()
        for word in self.stretches(escaped):
            ids = solved.get(word)
            if ids is None:
                ids = self.merge(word)
                if len(word) < 64:
                    solved[word] = ids
            out.append(ids)
        return b"".join(out)

    def chunks(self, escaped: str, chunk: int) -> Iterator[str]:
        """The text in parts of ``chunk`` characters or more that can be encoded apart."""
        held, size = [], 0
        for part in self.stretches(escaped):
            held.append(part)
            size += len(part)
            if size >= chunk:
                yield "".join(held)
                held, size = [], 0
        if held:
            yield "".join(held)


def escaped(text: Column) -> Column:
    """The text as pieces spell it: a leading space unless it is empty, and all spaces visible."""
    return F.when(text == "", "").otherwise(F.concat(F.lit(SPACE), F.translate(text, SPACE + " ", SIGN + SPACE)))


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", giant: int = GIANT_CHARS, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Add ``piece_ids``, the ids that the model's own tokenizer gives each whole text.

    Only a "▁" in the text itself differs: it is spelled in bytes, so that
    decoding tells it from a space. A NULL text has NULL, an empty one no ids.
    All other columns are kept. Texts longer than ``giant`` characters are
    solved in chunks of about ``chunk`` characters, with the same ids.
    """
    use_short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else np.frombuffer(shared.value.encode(t), dtype="<i4") for t in texts])

    long = F.length(text) > giant
    short_docs = docs.filter(~F.coalesce(long, F.lit(False))).withColumn("piece_ids", ids(escaped(F.col(text))))
    long_docs = docs.filter(long).withColumn("__key", F.sha2(F.col(text), 256))
    solved = _encode_in_chunks(
        long_docs.select("__key", escaped(F.col(text)).alias("s")).dropDuplicates(["__key"]), shared, chunk
    )
    return short_docs.unionByName(long_docs.join(solved, "__key").drop("__key"))


def _encode_in_chunks(texts: DataFrame, shared, chunk: int) -> DataFrame:
    """``__key, piece_ids`` of long texts (``__key, s``)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for key, s in zip(rows["__key"], rows["s"]):
                for no, part in enumerate(shared.value.chunks(s, chunk)):
                    yield pd.DataFrame({"__key": [key], "no": [no], "part": [part]})

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [np.frombuffer(shared.value.encode(part), dtype="<i4") for part in rows["part"]]
            yield pd.DataFrame({"__key": rows["__key"], "no": rows["no"], "ids": found})

    return (
        texts.mapInPandas(cut, "__key string, no int, part string")
        .repartition("__key", "no")
        .mapInPandas(solved, "__key string, no int, ids array<int>")
        .groupBy("__key")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("no", "ids"))), lambda c: c["ids"])).alias("piece_ids"))
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids spell; NULL for NULL."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary.text)

    @pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            spell = shared.value.__getitem__
            yield pd.Series(
                [None if x is None else b"".join(map(spell, x.tolist()))[1:].decode("utf-8", "replace") for x in lists]
            )

    return text(ids)


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    vocabulary = Vocabulary.load(model_path())
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = encode_pieces(docs, vocabulary)
    return found.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        decode_pieces(F.col("piece_ids"), vocabulary).eqNullSafe(F.col("text")).alias("round_trip"),
    )
