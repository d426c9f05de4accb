"""Incremental file ingestion.

``ingest_new_files`` loads every file under a landing folder that no earlier
run loaded. A file stream remembers loaded files in its checkpoint; each
micro-batch is written to its own ``batch_id=N`` folder with overwrite, so a
batch replayed after a crash rewrites the same folder instead of appending a
second copy. A run stops when nothing new is left (``availableNow``).

``read_evolving_csv`` reads drops whose later files add columns: files are
grouped by header, each group is read under its own header, and the groups
are merged by column name.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _relative_path(path_col: Column, root: str) -> Column:
    """The part of a file URI below ``root``."""
    root_path = re.sub(r"^[a-z]+:(//[^/]*)?", "", root.rstrip("/"))
    return F.regexp_extract(path_col, re.escape(root_path) + r"/(.*)$", 1)


def ingest_new_files(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    table_dir: str,
    checkpoint_dir: str,
    file_format: str = "csv",
    max_files_per_trigger: int = 100,
    options: dict[str, str] | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> int:
    """Append every not-yet-loaded file under ``root`` to ``table_dir``; returns the batches run.

    Rows get ``source_file`` (path below ``root``) and ``ingest_time``. For CSV,
    columns are taken by position, so later files may only add columns at the
    end; ``read_evolving_csv`` handles any layout. ``on_batch`` runs after each
    batch is stored, with the stored rows.
    """
    opts = {"header": "true", "recursiveFileLookup": "true", "maxFilesPerTrigger": str(max_files_per_trigger)}
    opts.update(options or {})
    stream = spark.readStream.format(file_format).schema(schema).options(**opts).load(root)
    tagged = stream.select("*", _relative_path(F.col("_metadata.file_path"), root).alias("source_file"))

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("ingest_time", F.current_timestamp())
        target = f"{table_dir.rstrip('/')}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(target)
        if on_batch is not None:
            on_batch(spark.read.parquet(target), batch_id)

    query = (
        tagged.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(query.recentProgress)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored raw table without its batch folder column."""
    return spark.read.parquet(table_dir).drop("batch_id")


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Path, size and modification time of every file under ``root`` (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", "modificationTime")
    )


def _first_lines(batches):
    from pyarrow import fs as pafs

    for pdf in batches:
        heads = []
        for p in pdf["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(p)
            with filesystem.open_input_stream(inner) as f:
                chunk = f.read(65536)
            heads.append(chunk.split(b"\n", 1)[0].decode("utf-8").rstrip("\r"))
        yield pd.DataFrame({"path": pdf["path"], "header": heads})


def file_headers(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """The header line of every CSV file, read by executors (only the first bytes of each file)."""
    return list_files(spark, root, glob).select("path").mapInPandas(_first_lines, "path string, header string")


def read_evolving_csv(spark: SparkSession, root: str, glob: str = "*.csv", sep: str = ",") -> DataFrame:
    """All CSV files under ``root`` as text columns merged by name, with ``source_file``.

    Columns missing from a file's header are NULL for its rows. Only the
    distinct headers and the file list reach the driver, never data rows.
    """
    headers = file_headers(spark, root, glob)
    groups = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    frames = []
    for g in groups:
        names = [c.strip().strip('"') for c in g["header"].split(sep)]
        schema = ", ".join(f"`{n}` string" for n in names)
        frame = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("sep", sep)
            .csv(list(g["paths"]))
            .withColumn("source_file", _relative_path(F.col("_metadata.file_path"), root))
        )
        frames.append(frame)
    if not frames:
        raise FileNotFoundError(f"no files matching {glob} under {root}")
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged


def rescue(df: DataFrame, hints: dict[str, Callable[[Column], Column]], out: str = "rescued_data") -> DataFrame:
    """Type the hinted columns; a non-empty value that misses its type becomes NULL and is kept in ``out``.

    ``out`` is a JSON object from column name to the original text, keys in
    name order, or NULL when nothing in the row was rescued.
    """
    names = sorted(hints)
    typed = df
    kept = []
    for n in names:
        raw = F.col(n)
        value = hints[n](raw)
        missed = raw.isNotNull() & (raw != "") & value.isNull()
        kept += [F.lit(n), F.when(missed, raw)]
        typed = typed.withColumn(f"__typed_{n}", value)
    bag = F.map_filter(F.create_map(*kept), lambda k, v: v.isNotNull())
    typed = typed.withColumn(out, F.when(F.size(bag) > 0, F.to_json(bag)))
    for n in names:
        typed = typed.withColumn(n, F.col(f"__typed_{n}")).drop(f"__typed_{n}")
    return typed
