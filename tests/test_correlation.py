"""Pairwise return correlation by blocked sums, against direct pairing in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, table_folder
from tickwise import jobs, jobs_sql
from tickwise.operators import correlation


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_direct_pairing(spark, scale):
    folder = table_folder(scale)
    assert_matches_sql(
        jobs.return_correlation_pairs(spark, folder), folder, jobs_sql.RETURN_CORRELATION_PAIRS, rel=1e-7, abs_tol=1e-9
    )


def test_block_size_does_not_change_the_result(spark):
    folder = table_folder("sf0.001")
    rows = jobs.rows_with_listing(spark, folder)
    small = correlation.return_correlation_pairs(rows, min_common=60, block_size=2)
    assert_matches_sql(small, folder, jobs_sql.RETURN_CORRELATION_PAIRS, rel=1e-7, abs_tol=1e-9)
