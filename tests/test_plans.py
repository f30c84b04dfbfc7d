"""Plan shape of every batch job: no Python evaluation, no cartesian or nested-loop joins,
and the scan of the sales table reads only the columns a job uses."""

from __future__ import annotations

import os

import pytest

from test_jobs_sql import CASES

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_stays_on_the_jvm_without_pair_joins(spark, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(job(spark, root))
    for op in BANNED:
        assert op not in plan, f"{name} plans {op}"


def test_trend_scan_reads_only_needed_columns(spark):
    from tallyspark.plans import trends

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(trends.trend_by_year(spark, root))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "salesdata" in line)
    for unused in ("customer_type", "list_price", "unnamed_20", "item_number", "u_m"):
        assert unused not in scan.split("Batched")[0]
