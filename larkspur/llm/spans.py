"""Locating pattern matches inside a text column with built-in functions only.

Spark returns the text of every regular-expression match but not its place.
The pieces between the matches come from ``split`` with the same pattern, so
running lengths of pieces and matches give each match its code-point offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,hit:string>"
LABELLED = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def matches(text: Column, pattern: str, needs: str = "") -> Column:
    """Every match of ``pattern``, leftmost first and not overlapping; texts without the substring ``needs`` are not searched."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(needs)), hits).otherwise(F.array().cast("array<string>")) if needs else hits


def located(text: Column, pattern: str, hits: Column) -> Column:
    """``array<struct<start, end, hit>>`` of the matches ``hits`` that ``pattern`` has in ``text``.

    ``hits`` comes from ``matches``, already computed as a column, so that texts without a match are never split. Offsets count code
    points from 0 and ends are exclusive.
    """
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    state = f"struct<at:int,found:array<{SPAN}>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found")).cast(state)

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + pair["piece"]
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found")).cast(state)

    pairs = F.zip_with(
        F.slice(pieces, 1, F.size(hits)), hits, lambda piece, hit: F.struct(piece.alias("piece"), hit.alias("hit"))
    )
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, step, lambda acc: acc["found"])).otherwise(none)


def labelled(spans: Column, kind: str, rank: int, score: Column | None = None) -> Column:
    """Tag located spans with their kind, its place in the list of kinds and a score."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            (F.lit(1.0) if score is None else score).alias("score"),
        ).cast(LABELLED),
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every labelled span by start, then kind, joined by commas."""
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
