from pyspark.sql import functions as F

from tidemark.llm.tables import join_spread


def test_rows_of_a_crowded_key_are_spread(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("k"))
    table = rows.groupBy("k").agg(F.count("*").alias("held"), F.min("doc_id").alias("least"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = join_spread(rows, table, "k", "doc_id", crowd=1000)
        tasks = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 20_000
    assert found.count() == 100_000 and found.where("k = -1 and least <> 1 or k <> -1 and least <> k").count() == 0
