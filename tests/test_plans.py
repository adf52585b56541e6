"""Plan shape of every job: no cartesian products, nested-loop joins or
Python UDF nodes; filters and column pruning reach the scans."""

from __future__ import annotations

import inspect

import pytest

from wikimaint import jobs

JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Spark has no function that takes accents off letters, and hashes of shortened
# titles come from array arithmetic; both work on Arrow batches.
IN_PYTHON = {"redirect_target_suggestions": {"ArrowEvalPython", "MapInPandas"}}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_forbidden_operators(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in set(FORBIDDEN) - IN_PYTHON.get(name, set()):
        assert op not in plan, f"{name} uses {op}"


def test_scan_pushdown_and_pruning(spark, data_root):
    plan = _plan(jobs.patrollable_redirects(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ptrp_reviewed), EqualTo(ptrp_reviewed,0)" in plan
    assert "ReadSchema: struct<rev_id:bigint,rev_actor:bigint>" in plan
    assert "ReadSchema: struct<actor_id:bigint,actor_name:string>" in plan
    # Text is read for the allowlist only and joined, whatever its size.
    assert plan.count("ReadSchema: struct<rev_id:bigint,content:string>") <= 1
