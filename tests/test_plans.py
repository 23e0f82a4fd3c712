"""Physical plan shape: grid joins are equi-joins, nothing runs in Python, parsing runs once."""

from __future__ import annotations

import os

from hotgrid import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_grid_joins_are_equi_joins(spark, data_root):
    t = _tables(data_root)
    for job in (jobs.range_join_job, jobs.distance_join_job, jobs.distance_self_join_job,
                jobs.trip_zone_pairs_job, jobs.sql_range_join_job, jobs.sql_distance_join_job):
        plan = _plan(job(spark, t))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__
        assert "HashJoin" in plan or "SortMergeJoin" in plan, job.__name__


def test_no_python_evaluation(spark, data_root):
    t = _tables(data_root)
    for job in (jobs.getis_ord_job, jobs.hot_zones_all_job, jobs.range_join_job, jobs.sql_hot_zones_job):
        plan = _plan(job(spark, t))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_small_zone_list_is_broadcast(spark, data_root):
    plan = _plan(jobs.hot_zones_all_job(spark, _tables(data_root)))
    assert "BroadcastHashJoin" in plan


def test_pickup_parsing_runs_once_per_row(spark, data_root):
    plan = _plan(jobs.cell_counts_job(spark, _tables(data_root)))
    # One match for the point text and one for the time, both inside one generator.
    assert plan.count("RLIKE") == 1
    assert plan.count("regexp_extract(") == 1
    assert "Generate" in plan


def test_trip_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.getis_ord_job(spark, _tables(data_root)))
    assert "ReadSchema: struct<pickup_time:string,pickup_point:string>" in plan


def test_hot_cells_scan_trips_once(spark, data_root):
    df = jobs.getis_ord_job(spark, _tables(data_root))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final or "ReusedSubquery" in final


def test_sql_distance_join_tests_texts_of_near_points_only(spark, data_root):
    plan = _plan(jobs.sql_distance_join_job(spark, _tables(data_root)))
    # Both sides are dealt out evenly, whatever the files they come from, and coordinates are compared before texts.
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert any("Join" in line and "SQRT(" in line.upper() for line in plan.splitlines())


def test_coordinates_are_read_once_per_row(spark, data_root):
    # Filters and cell numbers use the parsed numbers; they do not read them from the text again.
    plan = _plan(jobs.cell_counts_job(spark, _tables(data_root)))
    assert plan.count("as double)") == 2
