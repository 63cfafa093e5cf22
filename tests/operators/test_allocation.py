"""Tests for proportional allocation against exact fractions."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from unittest.mock import Mock

from starloom.expected import build_expected_sql
from starloom.operators import allocation
from starloom.reports.revenue import freight_allocation
from tests.support.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.support.frames import make_df


def assert_proportional_allocation(rows):
    """Assert that shares in (parent, amount, weight, share) rows are pro rata and sum exactly to the amount."""
    lines_by_parent = defaultdict(list)
    for parent, amount, weight, share in rows:
        lines_by_parent[parent, Fraction(amount)].append(
            (max(Fraction(weight), 0), Fraction(share))
        )
    for (_, amount), lines in lines_by_parent.items():
        total_weight = sum(weight for weight, _ in lines)
        assert sum(share for _, share in lines) == amount
        for weight, share in lines:
            exact_share = (
                amount * weight / total_weight if total_weight else amount / len(lines)
            )
            assert abs(share - exact_share) < Fraction(1, 10_000)


def test_shares_sum_to_parent_amount_across_partitions(spark, as_if_large, monkeypatch):
    rng = random.Random(1)
    amounts = [
        Decimal(text) for text in ("100", "-0.0007", "999999999999999.9999", "10", "0")
    ]
    weights = [Decimal(text) for text in ("0", "-3", "0.000001", "1", "77777.123456")]
    rows = [
        (
            parent,
            line * 211 + parent,
            rng.choice(weights[:2] if parent == 3 else weights),
        )
        for parent in range(len(amounts))
        for line in range(-50, 250)
    ]
    lines_df = make_df(spark, "parent int, line bigint, weight decimal(38,6)", rows)
    parents_df = make_df(spark, "parent int, amount decimal(19,4)", enumerate(amounts))

    def collect_allocations(df):
        shares = {"share": "amount"}
        result_df = allocation.allocate(
            df, parents_df, "parent", "line", "weight", shares
        )
        return collect_sorted_rows(
            result_df.select("line", "parent", "amount", "weight", "share")
        )

    allocations = collect_allocations(lines_df)
    assert len(allocations) == len(rows)
    assert_proportional_allocation(row[1:] for row in allocations)
    assert collect_allocations(lines_df.repartition(3)) == allocations
    for is_skewed in (True, False):
        monkeypatch.setattr(allocation, "is_lopsided", Mock(return_value=is_skewed))
        assert collect_allocations(lines_df.union(lines_df)) == allocations


def test_allocates_freight_and_tax_to_every_sold_line(spark, extracts):
    result_df = freight_allocation(spark, extracts)
    sold_lines = run_sql(build_expected_sql("sold_lines"), extracts)
    base_df = result_df.drop("freight_share", "tax_share")
    assert_tables_equal(base_df, sold_lines.select(base_df.columns))
    orders = {line["salesorderid"]: line for line in sold_lines.to_pylist()}
    lines = result_df.collect()
    for share_col, amount_col in (
        ("freight_share", "freight"),
        ("tax_share", "taxamt"),
    ):
        assert_proportional_allocation(
            (
                line.salesorderid,
                orders[line.salesorderid][amount_col],
                line.revenue,
                line[share_col],
            )
            for line in lines
        )
