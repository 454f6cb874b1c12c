from quotewright.llm.groups import with_group_totals
from tests.llm.corpus import collect_sorted_tuples
from tests.support import configured


def test_aggregates_skewed_group_across_multiple_partitions(spark, crowded):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "IF(id < 1000, -1, id DIV 2) AS team"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = with_group_totals(skewed_df, "team", "id", highest="max(id)")
        partition_counts = (
            totals_df.selectExpr("team", "spark_partition_id() AS task")
            .groupBy("team", "task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 500
    assert set(collect_sorted_tuples(totals_df, "id", "group_size", "highest")) == {
        (n, 1000, 999) if n < 1000 else (n, 2, n | 1) for n in range(3_000)
    }
