"""Physical-plan checks: filters reach the scan, columns are pruned, no Python runs."""

from __future__ import annotations

from stationframe.plans import temperature
from stationframe.plans.daily import daily_temperatures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_plan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(temperature.daily_table(spark, sf001))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNull(q_flag)" in pushed and "In(element" in plan.split("PushedFilters: [")[1].split("ReadSchema")[0]
    assert "ReadSchema: struct<station_id:string,date_int:string,element:string,value:int,q_flag:string>" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_daily_plan_shuffles_once(spark, sf001):
    plan = _plan(temperature.daily_table(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_building_a_pivot_with_known_elements_runs_no_job(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    daily_temperatures(obs)
    after = set(tracker.getJobIdsForGroup(None))
    assert after == before


def test_monthly_means_read_only_needed_columns(spark, sf001):
    plan = _plan(temperature.monthly_means(spark, sf001))
    assert "m_flag" not in plan.split("ReadSchema")[1].split("\n")[0]
