"""Check that each named query with reference SQL returns the same rows as that SQL."""

import pytest

from legwork.plans import legs
from legwork.plans.catalog import has_sql, build_reference_sql
from tests.support import (
    QUERIES,
    DuckDbReference,
    assert_same_rows,
    run_queries_concurrently,
    get_selected_names,
)


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, request):
    return run_queries_concurrently(spark, data_dir, get_selected_names(request))


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(outcomes, plain, name):
    expected = plain.result(name)
    assert expected.num_rows
    assert_same_rows(outcomes[name].result(), expected)


def test_reference_sql_steps_compose_into_one_statement(data_dir, plain):
    assert_same_rows(
        DuckDbReference(data_dir).query(build_reference_sql("duration_summary")),
        plain.result("duration_summary"),
    )


def test_reports_can_use_stored_legs(spark, data_dir, plain, warehouse):
    warehouse.legs.overwrite(
        spark.createDataFrame(plain.result("detect_legs"), warehouse.legs.schema)
    )
    assert_same_rows(
        legs.slow_legs(spark, data_dir, legs_dir=warehouse.folder),
        plain.result("slow_legs"),
    )
