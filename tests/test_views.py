"""The report views return what the jobs of the same name return, and show rows written after their creation."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same, rows_of_spark
from wattline.jobs import catalog, views
from wattline.sources.schemas import SCHEMAS


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_views_equal_the_jobs(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    report = {r["view_name"]: r for r in views.report_views(spark, tables_dir).collect()}
    assert len(report) == 5
    for name, row in report.items():
        job = catalog.QUERIES[name.removeprefix("vw_")](spark, tables_dir)
        view = spark.sql(f"SELECT * FROM {name}")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in job.schema], name
        rows = rows_of_spark(view, view.columns)
        assert_same(rows, rows_of_spark(job, job.columns), name)
        assert (row["row_count"], row["column_names"]) == (len(rows), job.columns)


def test_views_show_later_rows(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def reading(number):  # made-up readings for the test
        at = dt.datetime(2026, 1, 26, 10, 59, 50 + number, tzinfo=dt.timezone.utc)
        return number, 1, at, Decimal("230.000"), Decimal("50.000"), Decimal(f"{40 + 6 * number}.00"), None, None, None

    for name in SCHEMAS:
        write(name, [reading(1)] if name == "telemetry" else [])
    views.create_views(spark, str(tmp_path))
    assert spark.table("vw_thermal_anomalies").count() == 1
    write("telemetry", [reading(2)])
    assert [r["thermal_flag"] for r in spark.table("vw_thermal_anomalies").orderBy("reading_id").collect()] == [
        "NORMAL", "THERMAL_SPIKE"]
