"""The procedures return what the jobs return, for any arguments."""

import pytest

from compare import assert_same, rows_of_spark
from wattline.jobs import analytics, procedures
from wattline.jobs.common import node_location, open_tables


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_procedures_equal_the_jobs(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    report = {r["function_name"]: r for r in procedures.report_procedures(spark, tables_dir).collect()}
    assert set(report) == set(procedures.PROCEDURES)
    lat, lon = node_location(open_tables(spark, tables_dir).grid_node, 2)
    calls = {
        f"sp_find_nearest_batteries({lat}D, {lon}D, 20.5, 7)": analytics.nearest_batteries(spark, tables_dir, lat, lon, 20.5, 7),
        f"sp_dispatch_blackout_response({lat}D, {lon}D, 2)": analytics.blackout_dispatch(spark, tables_dir, lat, lon, 2),
        f"sp_dispatch_blackout_response({lat}D, {lon}D, -1)": analytics.blackout_dispatch(spark, tables_dir, lat, lon, -1),
        "sp_net_meter_invoice(NULL, DATE'2026-01-28', DATE'2026-02-03')": analytics.net_meter_invoice(
            spark, tables_dir, None, "2026-01-28", "2026-02-03"),
        "sp_net_meter_invoice(3, DATE'2026-01-01', DATE'2026-12-31')": analytics.net_meter_invoice(
            spark, tables_dir, 3, "2026-01-01", "2026-12-31"),
        "sp_calculate_grid_health_score()": analytics.grid_health_score(spark, tables_dir),
        "sp_calculate_grid_health()": analytics.stressed_node_count(spark, tables_dir),
    }
    for call, job in calls.items():
        result = spark.sql(f"SELECT * FROM {call}")
        assert [(f.name, f.dataType) for f in result.schema] == [(f.name, f.dataType) for f in job.schema], call
        assert_same(rows_of_spark(result, result.columns), rows_of_spark(job, job.columns), call)
        assert report[call.split("(")[0]]["column_names"] == job.columns


def test_results_can_be_joined(spark, sf001):
    procedures.create_procedures(spark, sf001)
    joined = spark.sql("SELECT count(*) AS n FROM sp_calculate_grid_health_score() s JOIN sp_calculate_grid_health() h ON s.health_score >= 0")
    assert joined.first()["n"] > 0
