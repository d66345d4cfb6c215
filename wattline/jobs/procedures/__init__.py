"""The stored procedures as SQL table functions, for analysts who call them by name.

A function is stored as SQL text over the tables' paths, so a call reads the rows that the tables hold
at that time. Its result can be filtered, joined and aggregated like a table, and it changes none.
Creating the functions again replaces them; with a shared metastore they outlive the session.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.geo import EARTH_RADIUS_M
from wattline.jobs.common import node_location, open_tables
from wattline.session import prepare
from wattline.sources.schemas import SCHEMAS
from wattline.sources.tables import table_path

PROCEDURES = {path.stem: path for path in sorted(Path(__file__).parent.glob("sp_*.sql"))}


def _metres(lat0: str, lon0: str) -> str:
    """Great-circle distance from a point to a row's ``lat`` and ``lon``, as SQL."""
    return (f"{2 * EARTH_RADIUS_M}D * asin(sqrt(least(1D, greatest(0D, pow(sin((radians(lat) - radians({lat0})) / 2), 2)"
            f" + cos(radians({lat0})) * cos(radians(lat)) * pow(sin((radians(lon) - radians({lon0})) / 2), 2)))))")


def create_procedures(spark: SparkSession, tables_dir: str) -> list[str]:
    """Create or replace every procedure over the tables of a folder and return their names."""
    tables = {name: f"parquet.`{table_path(tables_dir, name)}`" for name in SCHEMAS}
    for name, path in PROCEDURES.items():
        text = path.read_text().format(**tables, metres=_metres(f"{name}.lat", f"{name}.lng"))
        spark.sql(f"CREATE OR REPLACE FUNCTION {name}{text}")
    return list(PROCEDURES)


def report_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the procedures, then call each by name with its usual arguments for its row count and columns."""
    create_procedures(prepare(spark), tables_dir)
    lat, lon = node_location(open_tables(spark, tables_dir).grid_node, 1)
    calls = {
        "sp_find_nearest_batteries": f"{lat!r}D, {lon!r}D, 50, 5",
        "sp_dispatch_blackout_response": f"{lat!r}D, {lon!r}D, 1",
        "sp_net_meter_invoice": "1, DATE'2026-01-26', DATE'2026-02-08'",
        "sp_calculate_grid_health_score": "",
        "sp_calculate_grid_health": "",
    }

    def called(name: str) -> DataFrame:
        result = spark.sql(f"SELECT * FROM {name}({calls[name]})")
        columns = F.array(*map(F.lit, result.columns))
        return result.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("function_name"), "row_count", columns.alias("column_names"))

    return reduce(DataFrame.union, map(called, calls))
