"""Finding credentials in documents by fixed patterns and a character model.

Known shapes (assignments to a secret-like name, access key ids, long
hexadecimal runs) are found by regular expressions. Secrets of no known shape
are found by two character Markov models, one of random strings and one of
ordinary identifiers: a long token whose letters follow each other as in the
random strings rather than as in the identifiers is reported too.

Everything runs as built-in column functions; no document leaves its partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.spans import labelled, listed, located, matches
from larkspur.sources.tables import read_table

ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]++)"
#: A run that is too short cannot become long enough from a later start inside
#: it, so the minimum length may stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?:\G|(?<![0-9a-f]))[0-9a-f]{24,}+"

TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MIN_TOKEN = 20
TOKEN = r"(?:\G|(?<![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{20,}+"
#: Names are shorter than keys, so the models learn from shorter runs too.
SAMPLE = TOKEN.replace("{20,}", "{12,}")
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "token": TOKEN}
#: Labels of the training tokens: strings made by a random source, and names and words.
RANDOM_STRING = r"^(?:AKIA[A-Z0-9]{16,}|[0-9a-f]{24,})$"
IDENTIFIER = r"^[A-Za-z]+(?:[_-][A-Za-z]+)*$"


def token_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled training tokens of a corpus: ``token``, ``is_random``.

    Long tokens that have the shape of a generated key are the random strings;
    long tokens of letters, also joined by ``_`` or ``-``, are the ordinary
    identifiers. Tokens of any other make carry no label and are left out.
    """
    tokens = docs.select(F.explode(matches(F.col(text), SAMPLE)).alias("token"))
    return (
        tokens.withColumn(
            "is_random",
            F.when(F.col("token").rlike(RANDOM_STRING), True).when(F.col("token").rlike(IDENTIFIER), False),
        )
        .filter(F.col("is_random").isNotNull())
    )


def transition_scores(samples: DataFrame) -> list[float]:
    """Train both models: the log-likelihood ratio of every pair of neighbouring characters.

    ``samples`` has ``token`` and ``is_random``. Transition probabilities are
    add-one smoothed. The result has one value per ordered pair of
    ``TOKEN_CHARS`` (4,489 in all), whatever the number of samples; without any
    samples every ratio is 0.
    """
    size = len(TOKEN_CHARS)
    pairs = samples.select(
        "is_random",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring(F.col("token"), i, F.lit(2)))
        ).alias("pair"),
    )
    counts = {False: [[1] * size for _ in range(size)], True: [[1] * size for _ in range(size)]}
    place = {c: i for i, c in enumerate(TOKEN_CHARS)}
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][place[row["pair"][0]]][place[row["pair"][1]]] += row["count"]
    ratios = []
    for was_random, was_ordinary in zip(counts[True], counts[False]):
        totals = math.log(sum(was_ordinary)) - math.log(sum(was_random))
        ratios += [math.log(r) - math.log(o) + totals for r, o in zip(was_random, was_ordinary)]
    return ratios


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of ``token``: above 0, it looks random."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    state = "struct<before:int,total:double>"
    places = F.transform(
        F.sequence(F.lit(1), F.length(token)),
        lambda i: F.instr(F.lit(TOKEN_CHARS), F.substring(token, i, F.lit(1))) - 1,
    )

    def step(acc: Column, place: Column) -> Column:
        ratio = F.when(acc["before"] < 0, 0.0).otherwise(F.get(table, acc["before"] * len(TOKEN_CHARS) + place))
        return F.struct(place.alias("before"), (acc["total"] + ratio).alias("total")).cast(state)

    begin = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("total")).cast(state)
    return F.aggregate(places, begin, step, lambda acc: acc["total"]) / (F.length(token) - 1)


def scan_secrets(docs: DataFrame, ratios: list[float], text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Add the secrets of every text: ``base_spans`` and ``spans``, arrays of
    ``(start, rank, end, kind, score)`` in code points, ends exclusive.

    ``base_spans`` holds the matches of the fixed patterns (``assign``,
    ``access``, ``hex``). ``spans`` adds, as kind ``random``, each token of 20
    or more characters that touches none of them and whose mean
    log-likelihood ratio per character pair is at least ``min_score``. A NULL
    or empty text has empty arrays. Repeated rows are scanned each on its own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs
    found = found.withColumn("__token", matches(whole, TOKEN)).withColumn("__assign", matches(whole, ASSIGN))
    for name in ("access", "hex"):  # both lie inside a long token
        inside = F.when(F.size("__token") > 0, matches(whole, PATTERNS[name]))
        found = found.withColumn(f"__{name}", F.coalesce(inside, F.array().cast("array<string>")))
    spans = {name: located(whole, pattern, F.col(f"__{name}")) for name, pattern in PATTERNS.items()}
    long_enough = F.filter(
        spans["assign"], lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= 6
    )
    found = found.withColumn(
        "base_spans",
        F.concat(
            labelled(long_enough, "assign", 0), labelled(spans["access"], "access", 1), labelled(spans["hex"], "hex", 2)
        ),
    )
    apart = F.filter(
        spans["token"],
        lambda t: ~F.exists(F.col("base_spans"), lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
    )
    scored = F.transform(
        apart,
        lambda t: F.struct(
            t["start"].alias("start"),
            F.lit(3).alias("rank"),
            t["end"].alias("end"),
            F.lit("random").alias("kind"),
            randomness(t["hit"], ratios).alias("score"),
        ),
    )
    found = found.withColumn("__scored", scored)
    more = F.filter(F.col("__scored"), lambda s: s["score"] >= min_score)
    return found.withColumn("spans", F.concat("base_spans", more)).drop(
        "__assign", "__access", "__hex", "__token", "__scored"
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by known kind and the places of all of them.

    The character models are trained on all long tokens of the same documents.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, transition_scores(token_samples(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
