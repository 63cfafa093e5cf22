"""Tests for SCD Type 2 versioning and as-of joins against hand-computed results."""

import pytest

from starloom.operators.history import join_as_of, build_scd2_versions
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_scd2_creates_version_for_every_change_including_reverts_and_nulls(spark):
    towns = [None, None, "a", "a", "b", "a", None]
    history_df = make_df(
        spark,
        "id int, at int, town string",
        [(1, *entry) for entry in enumerate(towns)],
    )
    assert collect_sorted_rows(
        build_scd2_versions(history_df, "id", "at", ["town"])
    ) == [
        (1, 1, None, 0, 2, False),
        (1, 2, "a", 2, 4, False),
        (1, 3, "b", 4, 5, False),
        (1, 4, "a", 5, 6, False),
        (1, 5, None, 6, None, True),
    ]


def test_as_of_join_matches_record_effective_at_event_time(spark):
    history_df = make_df(
        spark,
        "id int, since int, number int, town string",
        [
            (1, 10, 2, "won"),
            (1, 10, 1, "lost"),
            (1, 20, 3, None),
            (None, 0, 4, "nobody"),
        ],
    )
    events = [
        (1, 9),
        (1, 10),
        (1, 19),
        (1, 19),
        (1, 25),
        (1, None),
        (2, 30),
        (None, 30),
    ]
    events_df = make_df(spark, "who int, at int", events)
    expected_matches = [(None, None), *[(2, "won")] * 3, (3, None), *[(None, None)] * 3]
    joined_df = join_as_of(
        events_df, history_df, ("who", "id"), ("at", "since"), "number"
    )
    assert collect_sorted_rows(joined_df) == [
        event + match for event, match in zip(events, expected_matches, strict=True)
    ]
