"""Physical plans stay on the JVM and parallel: no Python evaluation, no cartesian or nested-loop
joins, and ordered ledger-sized jobs window per key range instead of in one partition."""

from __future__ import annotations

import re

import pytest

from ledgerloom import jobs

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|"
                       r"ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas")

JOBS = [jobs.financial_position, jobs.member_balances, jobs.member_statements,
        jobs.member_running_balances, jobs.running_bank_balance, jobs.sort_ledger,
        jobs.participant_names, jobs.ledger_view, jobs.repeated_entries,
        jobs.duplicate_transaction_ids, jobs.ledger_quality_report, jobs.validate_transactions,
        jobs.patrol_monthly_fees, jobs.transfer_flows, jobs.flag_unusual_transactions]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pairwise_joins(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not FORBIDDEN.findall(plan)


@pytest.mark.parametrize("job", [jobs.running_bank_balance, jobs.sort_ledger,
                                 jobs.member_statements, jobs.member_running_balances])
def test_ordered_jobs_window_per_range(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, plan
    # The row-level window is partitioned by range (and member); only the small per-range
    # offsets table may be ordered without partitioning.
    assert any("_slice" in w for w in windows), windows
