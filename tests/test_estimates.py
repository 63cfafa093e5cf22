"""Tests that sketch-based estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.expected import build_expected_sql
from starloom.reports import estimates
from tests.support.compare import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_is_within_tolerance_and_matches_sketches(
    spark, store, folder
):
    result = estimates.approx_distinct_customers(spark, folder, store)
    exact_rows = collect_sorted_rows(
        run_sql(build_expected_sql("distinct_customers"), folder)
    )
    for actual, expected in zip(collect_sorted_rows(result), exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
    assert_tables_equal(
        estimates.distinct_customers(store.read(estimates.SKETCH_TABLE)), result
    )


def test_approx_wait_quantiles_are_within_rank_error(spark, folder):
    sql = f"""SELECT servicio_pos, year(fecha_solicitud), list(valid_wait ORDER BY valid_wait)
        FROM ({build_expected_sql("timed_requests")}) WHERE valid_wait IS NOT NULL GROUP BY ALL"""
    groups = (row.values() for row in run_sql(sql, folder).to_pylist())
    waits_by_group = {(service, year): waits for service, year, waits in groups}

    result = collect_sorted_rows(estimates.approx_wait_quantiles(spark, folder))
    assert len(result) == len(waits_by_group)
    for service, year, count, *quantiles in result:
        waits = waits_by_group[service, year]
        assert count == len(waits)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(waits, value) + 1, bisect_right(waits, value) + 1)
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
