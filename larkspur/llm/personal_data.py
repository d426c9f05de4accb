"""Finding personal data in documents: patterns, checksums and context words.

Regular expressions propose spans. Checks confirm them: the Luhn digit of card
numbers, the mod-97 remainder of bank accounts, the range of address parts,
the digit count of phone numbers. Words close by, such as "iban" or "passport",
then raise the score of a span; a pattern too weak to stand alone is reported
only where such words support it.

Everything runs as built-in column functions; no document leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.spans import LABELLED, listed, located, matches
from larkspur.sources.tables import read_table

#: Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers end where their country's length is reached; those of other countries go on as far as they can."""
    known = "|".join(c for countries in ACCOUNT_LENGTHS.values() for c in countries.split())
    exact = [rf"(?:{'|'.join(c.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in ACCOUNT_LENGTHS.items()]
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*exact, other])})(?![A-Za-z0-9])"


#: Possessive repeats never give back what they took: long runs stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _account_pattern(),
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A character that every match of a kind holds: texts without it are not searched.
NEEDS = {"email": "@", "phone": "+", "id_number": "-"}
#: Words, in any case, that make a kind likelier when they stand near a span.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|login",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile",
    "iban": "iban|account|bank",
    "id_number": "ssn|social security|passport|tax id|identity",
}
#: Score of a confirmed pattern before its context is read.
PRIOR = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "id_number": 0.3}
BASE_KINDS = ("email", "ip", "card", "phone")
NEAR = 40
CONTEXT_GAIN = 0.2
MIN_SCORE = 0.5


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits satisfies the Luhn check."""
    total = F.aggregate(
        F.sequence(F.lit(0), F.length(digits) - 1),
        F.lit(0),
        lambda acc, i: acc + _luhn_value(F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int"), i),
    )
    return total % 10 == 0


def _luhn_value(digit: Column, from_right: Column) -> Column:
    doubled = digit * 2
    return F.when(from_right % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)


def passes_mod97(account: Column) -> Column:
    """Whether a bank account number without spaces leaves 1 when divided by 97.

    The first four characters move to the end and letters count as 10 to 35.
    """
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(turned, i, F.lit(1))) - 1
        return F.when(value > 9, rest * 100 + value).otherwise(rest * 10 + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return passes_mod97(F.regexp_replace(hit, " ", ""))
    return F.lit(True)


def scan_personal_data(docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``personal_spans``: array of ``(start, rank, end, kind, score)`` in code points, ends exclusive.

    Kinds are ``email``, ``ip``, ``card``, ``phone``, ``iban`` and
    ``id_number``. A span's score is its kind's prior, raised by
    ``CONTEXT_GAIN`` when one of the kind's context words stands within 40
    characters; spans below ``min_score`` are left out, but the first four
    kinds are always kept. A NULL or empty text has an empty array. Repeated
    rows are scanned each on its own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(f"__{kind}", matches(whole, pattern, NEEDS.get(kind, "")))

    def scored(kind: str, rank: int) -> Column:
        def score(s: Column) -> Column:
            first = F.greatest(s["start"] - NEAR, F.lit(0))
            around = F.concat_ws(
                " ", F.substring(whole, first + 1, s["start"] - first), F.substring(whole, s["end"] + 1, F.lit(NEAR))
            )
            return F.lit(PRIOR[kind]) + F.when(around.rlike(f"(?i){CONTEXT[kind]}"), CONTEXT_GAIN).otherwise(0.0)

        sure = F.filter(located(whole, PATTERNS[kind], F.col(f"__{kind}")), lambda s: _confirmed(kind, s["hit"]))
        return F.transform(
            sure,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(rank).alias("rank"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
                score(s).alias("score"),
            ).cast(LABELLED),
        )

    found = found.withColumn("__all", F.concat(*[scored(kind, rank) for rank, kind in enumerate(PATTERNS)]))
    kept = F.filter("__all", lambda s: (s["rank"] < len(BASE_KINDS)) | (s["score"] >= min_score))
    return found.withColumn("personal_spans", kept).drop("__all", *[f"__{kind}" for kind in PATTERNS])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts of the common kinds and the places of all spans."""
    found = scan_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal_spans", lambda s: s["rank"] < len(BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_spans")).alias("spans")
    )
