from pyspark.sql import functions as F

from termcast.llm.skew import join_groups
from termcast.sources.scratch import materialize


def test_hot_key_does_not_skew_join_when_groups_exceed_broadcast_limit(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr("termcast.llm.skew.MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr("termcast.llm.skew.MAX_HOT_KEYS", 10)
    skewed_df = spark.range(3000, numPartitions=10).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS bucket"
    )
    joined_df = join_groups(
        skewed_df, materialize(skewed_df.groupBy("bucket").count()), "bucket", "count"
    )
    result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(zip(result.id, result["count"])) == [
        (n, 1 if n % 3 else 1000) for n in range(3000)
    ]
    assert result.task.value_counts().max() < 400
