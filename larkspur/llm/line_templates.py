"""Dropping lines that repeat across documents up to their variable fields.

Lines are sorted into a tree of fixed depth, as log parsers do: first by their
number of tokens, then by their leading tokens, with numbers masked. The lines
under a leaf show which of their tokens are fixed: the most frequent token of
each position belongs to the leaf's template. A line follows the template if it
differs in few scattered tokens, its fields; a longer stretch of other words is
text of its own, and such a line stays. A template that recurs is boilerplate:
it stays in the first document that has it and goes from the others. So does
any line that an earlier document has word for word.

Only built-in functions run. Texts move once, to be rewritten; before that, only
hashes of lines do, and the wording of lines under leaves that could recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import fresh_dir
from larkspur.sources.tables import read_table

#: So many leading tokens of a line lead to its leaf.
LEADING = 3
#: At most one token in so many may be a field.
TOKENS_PER_FIELD = 4
#: So many neighbouring tokens that differ from the template are text of a line's own.
OWN_TEXT = 3
#: A template recurs if lines of at least so many documents follow it.
RECURRENCE = 3


def leaf(line: Column) -> Column:
    """Place of a line in the tree, by its number of tokens and its leading ones."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, F.regexp_replace(F.substring_index(line, " ", LEADING), "[0-9]+", "0"))


def learn_templates(lines: DataFrame) -> DataFrame:
    """``(leaf, template)``: hashes of the most frequent token at each position of the ``tokens`` of a leaf's lines."""
    counts = lines.select("leaf", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").count()
    fixed = counts.groupBy("leaf", "at").agg(F.max(F.struct("count", "token"))["token"].alias("token"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "token")))
    return fixed.groupBy("leaf").agg(F.transform(in_order, lambda t: t["token"]).alias("template"))


def follows(tokens: Column, template: Column) -> Column:
    """Whether a line differs from a template of equal length in its fields only."""
    differs = F.array_join(F.zip_with(tokens, template, lambda a, b: F.when(a == b, "0").otherwise("1")), "")
    fields = F.length(F.replace(differs, F.lit("0"), F.lit("")))
    return (fields * TOKENS_PER_FIELD <= F.size(tokens)) & ~F.contains(differs, F.lit("1" * OWN_TEXT))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", recurrence: int = RECURRENCE) -> DataFrame:
    """Rewrite ``text`` without the lines that earlier documents have; adds ``n_dropped`` or replaces it.

    A line goes if an earlier document has the same line, or if it follows its
    leaf's template, lines of ``recurrence`` documents do, and one of these is
    earlier. Earlier means a smaller id. Blank lines, and repeats within one
    document, stay. All rows and other columns are kept; NULL and empty texts
    stay as they are. Documents without a numeric id are told apart and ordered
    by a hash of id and text. Repeated rows of one document are treated alike.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "lines")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # a written table has a known size, by which Spark decides whether to broadcast it
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    keyed = docs.withColumn("__hash", F.xxhash64(F.coalesce(F.col(text), F.lit("")))).withColumn(
        "__doc", F.coalesce(F.col(doc_id).try_cast("long"), F.xxhash64(F.col(doc_id), F.col(text)))
    )
    lines = (
        keyed.select("__doc", "__hash", F.posexplode(F.split(text, "\n")).alias("no", "line"))
        .filter(F.trim("line") != "")
        .withColumn("leaf", leaf(F.col("line")))
    )
    placed = stored(lines.withColumn("line", F.xxhash64("line")), "placed")

    ends = placed.groupBy("line").agg(F.min("__doc").alias("first"), F.max("__doc").alias("last")).filter("first < last")
    same = placed.join(ends, "line").filter("__doc > first").select("__doc", "__hash", "no")

    # a leaf whose lines are all equal has no fields to learn
    varied = placed.groupBy("leaf").agg(F.count_distinct("__doc").alias("docs"), F.min("line").alias("a"), F.max("line").alias("b"))
    varied = stored(varied.filter((F.col("docs") >= recurrence) & (F.col("a") < F.col("b"))).select("leaf"), "leaves")
    worded = lines.join(varied, "leaf").withColumn("tokens", F.transform(F.split("line", " "), lambda t: F.hash(t))).drop("line")
    worded = stored(worded, "worded")
    matched = worded.join(stored(learn_templates(worded), "templates"), "leaf").filter(follows(F.col("tokens"), F.col("template")))
    matched = stored(matched.select("__doc", "__hash", "no", "leaf"), "matched")
    recurring = matched.groupBy("leaf").agg(F.count_distinct("__doc").alias("docs"), F.min("__doc").alias("first"))
    alike = matched.join(recurring.filter(F.col("docs") >= recurrence), "leaf").filter("__doc > first").select("__doc", "__hash", "no")

    repeated = same.union(alike).groupBy("__doc", "__hash").agg(F.collect_set("no").alias("__gone"))
    kept = F.filter(F.split(text, "\n"), lambda line, no: ~F.array_contains("__gone", no))
    return (
        keyed.join(repeated, ["__doc", "__hash"], "left")
        .withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped", F.coalesce(F.size("__gone"), F.lit(0)).cast("long"))
        .select(*[c for c in docs.columns if c.lower() != "n_dropped"], "n_dropped")
    )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many went."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
