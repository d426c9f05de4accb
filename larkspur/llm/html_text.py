"""Extracting the main text of web pages as their best-scoring stretch.

A page is read as one sequence of words and tags. Each scores by how much more
often its like stands inside the main content than outside it, learned from
pages that mark their article; words mostly score above zero and tags below.
One pass then finds the contiguous stretch of the highest sum, and its text is
the main text, without the parts that never belong to an article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from larkspur.sources.tables import read_table

#: The weights are learned from at most so many pages, chosen by a hash of their html.
MAX_TRAINING_PAGES = 5_000
#: Elements whose content is never text, and those that never belong to an article.
UNSEEN = "script|style|noscript|template|svg|title|textarea"
ASIDE = frozenset("nav aside footer form button select iframe dialog menu".split())
#: Words in a class, id or role that mark such a part, and reader comments among them.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo|cookie\w*|consent|notice|popup|modal|menu|nav\w*|breadcrumbs?"
    r"|sidebar|footer|comments?|respond|replies|share|social|related|newsletter|subscribe)(?:$|[\s_-])",
    re.I,
)
COMMENTS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|respond|replies)(?:$|[\s_-])", re.I)
INLINE = frozenset("a abbr b bdi bdo br cite code em font i img kbd mark q s small span strong sub sup time u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_DROPPED = re.compile(rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|</?[a-z][^<>]*\Z", re.I | re.S)
_TOKEN = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)")
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class _Element:
    """An open element: how many words it holds, and whether it looks like a side part."""

    __slots__ = ("name", "outer", "suspect", "bulky", "marked", "begin", "words", "wraps", "apart")

    def __init__(self, name: str, outer: _Element | None, named: str, begin: int):
        self.name, self.outer, self.begin, self.words, self.wraps, self.apart = name, outer, begin, 0, False, False
        self.marked = outer is not None and (outer.marked or outer.name in ("main", "article"))
        by_name = bool(named and name not in ("html", "body", "main", "article") and ASIDE_NAME.search(named))
        self.suspect = name in ASIDE or by_name
        #: Whether it may be a wrapper of the whole text if it holds most words.
        self.bulky = (name == "form" or name not in ASIDE) and not COMMENTS_NAME.search(named)


def tokens(page: str | None) -> Iterator[tuple[str, str, bool, bool]]:
    """Runs of text and tags in page order: ``(kind, text, in article, in a side part)``.

    The kind of a run of text is the block around it; that of a tag its name.
    What looks like a side part is none if the main content stands in it: the
    first ``main`` or ``article``, or most words of the page.
    """
    stack: list[_Element] = []
    elements: list[_Element] = []
    found, marks, total = [], set(), 0
    for m in _TOKEN.finditer(_DROPPED.sub(" ", page or "")):
        closing, name, attributes, run = m.groups()
        name = (name or "").lower()
        if name and not closing and name not in VOID:
            named = " ".join(filter(None, (x for t in _NAMED.findall(attributes) for x in t)))
            element = _Element(name, stack[-1] if stack else None, named, total)
            element.suspect |= name == "header" and not any(e.name == "article" for e in stack)
            if name in ("main", "article") and name not in marks:
                marks.add(name)
                for e in stack:
                    e.wraps = True
            stack.append(element)
            elements.append(element)
        inside = any(e.name == "article" for e in stack)
        last = stack[-1] if stack else None
        if run is not None:
            block = next((e.name for e in reversed(stack) if e.name not in INLINE), "")
            text = html.unescape(run)
            total += len(text.split())
            found.append((f"text in {block}", text, inside, last))
        else:
            found.append((closing + name, "", inside, last))
            if closing and any(e.name == name for e in stack):
                while True:
                    element = stack.pop()
                    element.words = total - element.begin
                    if element.name == name:
                        break
    for e in stack:
        e.words = total - e.begin
    for e in elements:  # outer ones come first
        holds_text = e.wraps or (e.bulky and 2 * e.words > total and (e.marked or not marks))
        e.apart = (e.outer is not None and e.outer.apart) or (e.suspect and not holds_text)
    for kind, text, inside, last in found:
        apart = last is not None and last.apart
        yield kind + " aside" if apart and kind.startswith("text in") else kind, text, inside, apart


def learn_weights(pages: DataFrame, page: str = "html") -> dict[str, float]:
    """Log-odds of standing inside the article, for each kind of word and tag.

    Pages that mark exactly one article serve as labels; at most
    ``MAX_TRAINING_PAGES`` of them take part. Without any, the result is empty
    and every word counts 1 and every tag -1.
    """
    labelled = (
        pages.select(F.col(page).alias("page"))
        .filter(F.size(F.regexp_extract_all("page", F.lit(r"(?i)<article[\s>]"), F.lit(0))) == 1)
    )
    # a share of twice the bound goes into the choice, so it does not gather every page in one task
    share = max(1, labelled.count() // (2 * MAX_TRAINING_PAGES))
    order = F.xxhash64("page")
    labelled = labelled.filter(F.pmod(order, F.lit(share)) == 0).orderBy(order).limit(MAX_TRAINING_PAGES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen = [
                (kind, inside, max(1, len(text.split())) if kind.startswith("text") else 1)
                for p in rows["page"]
                for kind, text, inside, _ in tokens(p)
                if not kind.startswith("text") or text.strip()
            ]
            yield pd.DataFrame(seen, columns=["kind", "inside", "n"]).groupby(["kind", "inside"], as_index=False).sum()

    counts = labelled.mapInPandas(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    table: dict[str, list[float]] = {}
    for row in counts.filter(F.col("kind").startswith("text") | (F.length("kind") <= 12)).collect():
        table.setdefault(row["kind"], [0.5, 0.5])[row["inside"]] += row["n"]
    return {kind: math.log(inside / outside) for kind, (outside, inside) in table.items()}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring stretch of a page, one line for each block."""
    sequence = list(tokens(page))
    best, total, begin, span = 0.0, 0.0, 0, (0, 0)
    for k, (kind, text, _, apart) in enumerate(sequence):
        if kind.startswith("text"):
            total += weights.get(kind, -1.0 if apart else 1.0) * len(text.split())
        else:
            total += weights.get(kind, -1.0)
        if total <= 0:
            total, begin = 0.0, k + 1
        elif total > best:
            best, span = total, (begin, k + 1)
    blocks, line = [], []
    for kind, text, _, apart in sequence[slice(*span)]:
        if kind.startswith("text"):
            if not apart:
                line.append(text)
        elif kind.lstrip("/") == "br":
            line.append(" ")
        elif kind.lstrip("/") not in INLINE:
            blocks.append("".join(line))
            line = []
    blocks.append("".join(line))
    return "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def extracted_text(page: Column, weights: dict[str, float]) -> Column:
    """``main_text`` of an html column; a NULL or empty page has an empty text."""

    @pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: main_text(p, weights))

    return text(F.coalesce(page, F.lit("")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", extracted_text(F.col("html"), learn_weights(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
