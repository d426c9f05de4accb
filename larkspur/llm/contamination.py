"""Finding passages of benchmark items in training documents.

The documents are indexed by position: for every occurrence of an anchor term
the index keeps its place and the words around it. The anchor of a benchmark
window is its rarest term, so few occurrences are looked at; the lists of the
other terms are then intersected at their offsets from the anchor. What agrees
in every place is an exact phrase; what has nearly all words close by is a
proximity match.

Everything runs as built-in functions, and no document text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.tables import read_table

WINDOW = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: So many anchor terms are looked up in one pass over the documents; a larger benchmark takes more passes.
TERMS_AT_ONCE = 50_000
NEAR_SHARE = 0.8


def words_of(text: Column) -> Column:
    """The words of a text, letters A-Z in lower case; a NULL text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def anchored_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Every window of every item with its anchor: ``item_id, words, offset, term``.

    The anchor is the term that the fewest windows of all items hold, of equal
    ones the longest. An item of fewer words than a window is one window.
    """
    listed = items.filter(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    windows = (
        listed.filter(F.size("w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s + 1, window))).alias("words"))
        .distinct()
    )
    terms = windows.select("item_id", "words", F.posexplode("words").alias("offset", "term"))
    rarity = terms.groupBy("term").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct("n", (-F.length("term")).alias("short"), "offset", "term")).alias("best")
    return terms.join(rarity, "term").groupBy("item_id", "words").agg(rarest).select("item_id", "words", "best.offset", "best.term")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Where benchmark windows occur in each document: ``doc_id, n_words, passages, near_items``.

    ``passages`` is an array of ``(item_id, start, length)`` in words, one for
    each exact occurrence; ``near_items`` has the ids of items of which some
    window has 8 of 10 words around its anchor, but not in order. There is one
    row for each row of ``docs``, repeated rows and those without id included.
    A document without words, and an empty benchmark, have no passages. Items
    without id take no part.
    """
    windows = anchored_windows(items, item_id, item_text, window).checkpoint()
    passes = max(1, -(-windows.select("term").distinct().count() // TERMS_AT_ONCE))
    rows = docs.select(
        F.monotonically_increasing_id().alias("__row"), F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("__words")
    )
    matches = None
    for part in range(passes):
        mine = windows.filter(F.pmod(F.xxhash64("term"), F.lit(passes)) == part)
        found = _matches(rows, mine, window)
        matches = found if matches is None else matches.unionByName(found)
    return (
        matches.groupBy("__row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.collect_set("passage").alias("passages"),
            F.collect_set("near_item").alias("near_items"),
        )
        .drop("__row")
    )


def _matches(rows: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """The windows around every posting, and at least one row for each document."""
    terms = [row["term"] for row in windows.select("term").distinct().collect()]

    def posting(at: Column) -> Column:
        begin = F.greatest(at - (window - 1), F.lit(0))
        return F.struct(
            F.get("__words", at).alias("term"),
            at.alias("at"),
            (at - begin).alias("lead"),
            F.slice("__words", begin + 1, at - begin + window).alias("around"),
        )

    places = F.when(F.size("__words") > 0, F.sequence(F.lit(0), F.size("__words") - 1))
    index = F.transform(F.filter(places, lambda i: F.get("__words", i).isin(terms)), posting)
    postings = rows.select("__row", "doc_id", F.size("__words").cast("long").alias("n_words"), F.explode_outer(index).alias("p"))

    begin, length = F.col("p.lead") - F.col("w.offset"), F.size("w.words")
    exact = (begin >= 0) & (F.slice("p.around", F.greatest(begin, F.lit(0)) + 1, length) == F.col("w.words"))
    close = F.size(F.array_intersect("p.around", "w.words")) >= NEAR_SHARE * F.size(F.array_distinct("w.words"))
    place = F.struct(F.col("w.item_id").alias("item_id"), (F.col("p.at") - F.col("w.offset")).alias("start"), length.alias("length"))
    return postings.join(
        F.broadcast(windows.select(F.struct("*").alias("w"))), F.col("p.term") == F.col("w.term"), "left"
    ).select(
        "__row",
        "doc_id",
        "n_words",
        F.when(exact, place).alias("passage"),
        F.when(close & ~exact, F.col("w.item_id")).alias("near_item"),
    )


def hit_words(passages: Column) -> Column:
    """Number of words that lie in at least one passage."""
    places = F.transform(passages, lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        hit_words(F.col("passages")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
