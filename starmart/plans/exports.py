"""Exports of the star schema for downstream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal


def export_by_month(fact: DataFrame, out: str) -> DataFrame:
    """Write the fact table as Parquet folders ``year=YYYY/month=M``.

    Rows are range-partitioned by (year, month, songplay_id) before the write,
    so tasks stay balanced even when one month dominates and each task writes
    into only one or two folders. Returns per folder: year, month, rows and the
    songplay_id range, computed from the files read back.
    """
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    parted = fact.withColumn("year", cal.year("start_time")).withColumn("month", cal.month("start_time"))
    (
        parted.repartitionByRange(n, "year", "month", "songplay_id")
        .write.partitionBy("year", "month")
        .parquet(out)
    )
    back = fact.sparkSession.read.parquet(out)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("songplay_id").alias("min_songplay_id"),
        F.max("songplay_id").alias("max_songplay_id"),
    )
