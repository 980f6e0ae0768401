import pytest
from pyspark.sql import functions as F

from morrowatt.llm.joins import bounded_sample, salt_skewed_keys, skew_join
from tests.llm.support import collect_sorted_tuples


@pytest.mark.usefixtures("large_tables")
def test_only_skewed_keys_are_salted_and_replicated(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = df.groupBy("key").agg(
        F.count("*").alias("members"), F.min("id").alias("first")
    )
    salted_df, replicated_df = salt_skewed_keys(df, lookup_df, "key", by="id")
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 150
    assert replicated_df.count() == 6000 + 30
    joined_df = skew_join(df, lookup_df, "key", by="id")
    assert collect_sorted_tuples(joined_df, "id", "first") == collect_sorted_tuples(
        df.join(lookup_df, "key"), "id", "first"
    )


def test_sample_is_bounded_per_stratum_and_ignores_row_order(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 3, 'rare', 'common') AS kind")
    sample = collect_sorted_tuples(bounded_sample(df, 50, per="kind"))
    assert [kind for _, kind in sample] == ["rare"] * 3 + ["common"] * 50
    assert (
        collect_sorted_tuples(bounded_sample(df.repartition(5), 50, per="kind"))
        == sample
    )
