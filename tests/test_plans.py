"""Tests that every plan with a SQL definition returns the same result as that definition."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from mastwatch.plans import definitions
from mastwatch.plans.catalog import PLANS
from tests.support import assert_matches_sql_definition


def assert_no_slow_operator(df):
    physical_plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan
    )


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the physical plan of every write, since most work ends in a write, inside or outside a micro-batch."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_no_slow_operator(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.mark.parametrize("name", [name for name in PLANS if definitions.exists(name)])
@pytest.mark.parametrize("data", ["odd", "sample", "empty"])
def test_plan_matches_its_definition(request, overlapped, data_sets, name, data):
    def check_plan(name, data):
        session, data_dir = data_sets[data]
        result_df = PLANS[name](session, data_dir)
        assert_matches_sql_definition(result_df, name, data_dir)
        assert_no_slow_operator(result_df)

    overlapped(request, check_plan)
