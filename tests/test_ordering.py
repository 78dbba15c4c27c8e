"""Distributed positions against a plain sort."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jamtrail.operators.ordering import exclusive_prefix_sum, global_row_number


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=0, max_size=4), st.integers(0, 5)), min_size=0, max_size=40,
                unique_by=lambda t: t[0]))
def test_prefix_sums_follow_the_sorted_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, w long")
    got = {r.k: r.before for r in exclusive_prefix_sum(df, ["k"], "w", "before", partitions=3).collect()}
    running, expected = 0, {}
    for k, w in sorted(rows, key=lambda t: t[0].encode("utf-8")):
        expected[k] = running
        running += w
    assert got == expected


def test_row_numbers_are_a_permutation(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"))
    got = sorted((r.v, r.row_number) for r in global_row_number(df, ["v"], partitions=4).collect())
    assert got == [(i, i) for i in range(500)]
