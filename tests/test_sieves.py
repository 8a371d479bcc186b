"""Bloom filtering loses no rows, and a large build shuffles only the rows and columns that its rules need."""

import pytest

from tests.comparison import sorted_rows
from tests.samples import booking, client, provider, trip
from tripledger.scaling.sieves import (
    BLOOM_FILTER_WORDS,
    held_back,
    build_bloom_filter,
    sifted,
)


@pytest.mark.parametrize(
    ("n_words", "most_passed"), [(1, 5003), (BLOOM_FILTER_WORDS, 510)]
)
def test_bloom_filter_splits_rows_without_false_negatives(spark, n_words, most_passed):
    boundary_df = spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,)], "id bigint"
    )
    df = spark.range(-2500, 2500).union(boundary_df)
    keys_df = spark.range(-2500, 2500, 10).union(boundary_df)
    bloom_filter = build_bloom_filter(keys_df, "id", n_words)
    passed_df, excluded_df = (
        filter_fn(df, bloom_filter, "id", n_words) for filter_fn in (sifted, held_back)
    )
    assert sorted_rows(passed_df.union(excluded_df)) == sorted_rows(df)
    assert set(sorted_rows(keys_df)) <= set(sorted_rows(passed_df))
    assert passed_df.count() <= most_passed
    assert bloom_filter.count() <= n_words
