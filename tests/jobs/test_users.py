"""Tests for upserts into the user dimension table."""

import pytest

from tapelake.jobs.users import UserDimension
from tests.support import (
    time_at,
    with_failing_column,
    make_dataframe,
    make_user_update,
    users,
    values,
)


@pytest.fixture
def dimension(spark, lake):
    user_dimension = UserDimension(lake)
    user_dimension.create_if_missing(
        make_dataframe(spark, "user_registry", users(XA=[1, 2]))
    )
    return user_dimension


def read_user_countries(dimension):
    return values(dimension.read(), "user_id", "country_code")


def test_upsert_inserts_updates_and_rejects_idempotently(spark, dimension):
    rows = [
        make_user_update(1, 2, "XB"),
        make_user_update(2, 3, ""),
        make_user_update(3, None, "XC"),
        make_user_update(4, 1, None),
    ]
    for _ in range(2):
        dimension.upsert(make_dataframe(spark, "user_updates", rows * 2))
        assert read_user_countries(dimension) == [(1, "XA"), (2, "XB"), (3, "")]
        assert values(dimension.rejected.read(), "update_id") == [3, 4]


def test_upsert_ignores_late_arriving_older_update(spark, dimension):
    for update in (
        make_user_update(1, 1, "XB"),
        make_user_update(2, 1, "XC", time_at(hours=-1)),
    ):
        dimension.upsert(make_dataframe(spark, "user_updates", [update]))
    assert read_user_countries(dimension) == [(1, "XB"), (2, "XA")]


def test_failed_upsert_leaves_dimension_unchanged(spark, dimension):
    updates_df = make_dataframe(
        spark,
        "user_updates",
        [make_user_update(1, 1, "XB"), make_user_update(2, 3, "XB")],
    )
    with pytest.raises(Exception, match="lost disk"):
        dimension.upsert(with_failing_column(updates_df, "updated_at"))
    assert read_user_countries(dimension) == [(1, "XA"), (2, "XA")]


def test_create_if_missing_preserves_existing_dimension(spark, dimension):
    dimension.create_if_missing(make_dataframe(spark, "user_registry", users(XZ=[9])))
    assert read_user_countries(dimension) == [(1, "XA"), (2, "XA")]
