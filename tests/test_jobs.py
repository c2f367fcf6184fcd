"""Test each built-in job against reference SQL or a brute-force check, using sample, adversarial and empty data."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.cli.reporting import discover_jobs
from millrace.operators import sequences
from tests import brute_force
from tests.exports import write_export
from tests.support import assert_same_table, database, get_physical_plan

JOBS = discover_jobs()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "sample": data_root / "sf0.001",
        "hostile": write_export(tmp_path_factory.mktemp("hostile"), seed=1),
        "empty": write_export(tmp_path_factory.mktemp("empty"), seed=None),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Precompute the selected test cases in a thread pool, since a single job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, data):
        df = JOBS[job](spark, str(folders[data]))
        return df.toArrow(), get_physical_plan(df)

    with pytest.MonkeyPatch.context() as patch:
        # Force hot keys in these small tables to be split into segments, as they would be at scale.
        patch.setattr(sequences, "MIN_SEGMENT_ROWS", 1)
        patch.setattr(sequences, "SAMPLES_PER_SEGMENT", 3)
        pool = ThreadPoolExecutor(4)
        yield {
            (case["job"], case["data"]): pool.submit(run_job, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_result(job, data, folders, results):
    result, plan = results[job, data].result()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    sql_module = importlib.import_module(
        JOBS[job].__module__.replace(".queries", ".sql")
    )
    with database(folders[data]) as db:
        if sql := getattr(sql_module, job.upper(), None):
            assert_same_table(result, db.sql(sql).to_arrow_table())
        else:
            getattr(brute_force, job)(result, db)
