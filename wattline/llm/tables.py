"""Small helpers shared by the corpus operators: tables written once to the cluster's
shared folder, numbering without single-task windows, and word splitting."""

from __future__ import annotations

import json
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.session import new_run_dir, prepare

# ASCII white space; everything else belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Folders of the tables that this process has written and not dropped.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def prepare_text(spark: SparkSession) -> SparkSession:
    """Settings for tables of texts: those of every job, and small batches to Python, which bound its memory."""
    spark = prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    This computes ``df`` a single time, cuts its lineage, and keeps the rows readable
    when the executors that made them are lost.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def drop_written(*tables: DataFrame) -> None:
    """Delete the files of tables that ``write_once`` returned, once nothing will read them again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few driver-side rows, marked for broadcast; ``schema`` lists ``name type`` pairs."""
    names = [column.split()[0] for column in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    table = F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")
    return F.broadcast(spark.range(1).select(F.inline(table)))


def number_within(df: DataFrame, group: str, order: list[str], rows: int, out: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... in column ``out``.

    Each group is cut into about sqrt(``rows``) hash buckets; a bucket is numbered by
    itself and shifted by the sizes of the buckets before it, so that a group holding
    most of the table is still spread over many tasks.
    """
    buckets = max(1, int(rows**0.5))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = df.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    numbered = df.withColumn("_row", F.row_number().over(within)).join(offsets, [group, "_bucket"])
    return numbered.withColumn(out, F.col("_offset") + F.col("_row") - 1).drop("_bucket", "_row", "_offset")


def filled(text: str | Column = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and ``version``, the hash of their text, ``dropped`` names."""
    # The caller's row stays in a struct of its own, whatever its columns are called.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(filled()).alias("version"))
    return rows.join(dropped.select("doc_id", "version"), ["doc_id", "version"], "left_anti").select("row.*")
