import pytest
from pyspark.sql.functions import lit

from cohort_release.operators import joins
from tests.support.tables import assert_same_rows, make_df, collect_tuples

INTERNAL_COLUMN_NAMES = ("_salt", "_SALTS", "_hot_key", "_lookup_key_0")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_preserves_columns_that_collide_with_internal_names(
    spark, as_if_huge, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    skewed_df = make_df(spark, "id bigint", [*[(1,)] * 30, (2,), (3,), (None,)])
    skewed_df = skewed_df.withColumns(
        {name: lit(name) for name in INTERNAL_COLUMN_NAMES}
    )
    lookup_df = make_df(spark, "id bigint, label string", [(1, "hot"), (2, "cold")])
    salted_df = joins.join_salted(skewed_df, lookup_df, "id", how)
    expected_df = skewed_df.join(lookup_df, "id", how)
    assert salted_df.dtypes == expected_df.dtypes
    assert_same_rows(salted_df, collect_tuples(expected_df))
