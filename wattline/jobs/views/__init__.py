"""The analytical reports as SQL views, for analysts who query them by name.

A view is stored as SQL text over the tables' paths. Spark plans that text anew for every
query, so a view shows the rows that its tables hold at that time, files added after its
creation included. Creating the views again replaces them, with those of another table folder
if need be. With a shared metastore they outlive the session.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs.common import NIGHTLY_AS_OF
from wattline.session import prepare
from wattline.sources.schemas import SCHEMAS
from wattline.sources.tables import table_path

VIEWS = {path.stem: path for path in sorted(Path(__file__).parent.glob("vw_*.sql"))}


def create_views(spark: SparkSession, tables_dir: str, as_of: str = NIGHTLY_AS_OF) -> list[str]:
    """Create or replace every report view over the tables of a folder and return their names."""
    tables = {name: f"parquet.`{table_path(tables_dir, name)}`" for name in SCHEMAS}
    for name, path in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {path.read_text().format(**tables, as_of=as_of[:10])}")
    return list(VIEWS)


def report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report views, then query each by name for its row count and columns."""
    counts = None
    for name in create_views(prepare(spark), tables_dir):
        columns = F.array(*[F.lit(column) for column in spark.table(name).columns])
        row = spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(
            F.lit(name).alias("view_name"), "row_count", columns.alias("column_names"))
        counts = row if counts is None else counts.unionByName(row)
    return counts
