"""Test that jobs return the same rows when lost shuffle output is recomputed."""

import pytest

from starloom.plans.gold import fact_sales
from starloom.plans.silver import clean_crm_prd
from starloom.reports.products import product_abc_classes
from tests.support import assert_matches_sql, connect_duckdb, losing_shuffle_output


@pytest.mark.parametrize("job", [fact_sales, clean_crm_prd, product_abc_classes])
def test_salting_and_range_partitioning_are_correct_after_recomputation(
    large, odd_dir, job
):
    with losing_shuffle_output(large) as was_recomputed:
        for _ in range(200):
            assert_matches_sql(
                job(large, odd_dir).toArrow(), job.__name__, connect_duckdb(odd_dir)
            )
            if was_recomputed():
                break
