from pyspark.sql.functions import least, lit, spark_partition_id

from regiometer.operators import balance
from regiometer.operators.balance import COPIES, repartition_for_aggregation
from tests.support import rows


def test_repartition_bounds_partition_size_and_preserves_counts_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 100)
    skewed_df = spark.range(4000, numPartitions=2).select(
        least("id", lit(2000)).alias("key")
    )
    repartitioned_df = repartition_for_aggregation(skewed_df, ["key"])
    assert max(
        rows(repartitioned_df.groupBy(spark_partition_id()).count(), "count")
    ) <= (100,)
    assert rows(repartitioned_df.groupBy("key").sum(COPIES)) == [
        *((n, 1) for n in range(2000)),
        (2000, 2000),
    ]
