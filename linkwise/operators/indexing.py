"""Dense 0..n-1 numbering of a table in a chosen order, without a global window.

The table is range-partitioned on the order columns and sorted inside each
partition; each row's place in its partition comes from
``monotonically_increasing_id`` and the partition's offset from a running
total over per-partition counts (one row per partition). The result is
checkpointed so the numbering is fixed even if a machine is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.session import checkpoint_dir


def with_dense_index(df: DataFrame, order_cols: list[str], name: str = "idx",
                     num_partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a running total over it is cheap and its size is
    # bounded by the partition count, so it is broadcast.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = ordered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long")).drop(
        "_pid", "_mid", "_first", "_off")
