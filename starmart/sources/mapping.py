"""Checking the JSON path mapping before any raw log file is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STAGING_EVENTS
from .json_lines import PATH_PATTERN


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """``(position, path)`` from a mapping file, a JSON object whose ``jsonpaths`` lists the paths."""
    content = spark.read.schema("jsonpaths array<string>").option("multiLine", "true").json(path)
    return content.select(F.posexplode("jsonpaths").alias("_at", "path")).select(
        (F.col("_at") + 1).alias("position"), "path"
    )


def validate_mapping(json_paths: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(position, column_name, path, valid)`` for each staging column.

    A position is valid when exactly one mapping row has it and its path is a
    well-formed JSON path.
    """
    cols = columns or STAGING_EVENTS.columns
    spark = json_paths.sparkSession
    wanted = spark.createDataFrame(
        [(i, c) for i, c in enumerate(cols, start=1)], "position int, column_name string"
    )
    per = json_paths.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("path").alias("path")
    )
    return wanted.join(per, "position", "left").select(
        "position",
        "column_name",
        "path",
        F.coalesce((F.col("_n") == 1) & F.col("path").rlike(PATH_PATTERN), F.lit(False)).alias("valid"),
    )


def checked_paths(json_paths: DataFrame, columns: list[str] | None = None) -> list[str]:
    """The mapping's paths in position order, or an error if it is not usable.

    Rejects missing, repeated, extra or malformed positions. The mapping is a
    small configuration table, so it is read on the driver.
    """
    cols = columns or STAGING_EVENTS.columns
    report = validate_mapping(json_paths, cols).orderBy("position").collect()
    bad = [r["position"] for r in report if not r["valid"]]
    extra = (
        json_paths.where(~F.col("position").between(1, len(cols)) | F.col("position").isNull())
        .select("position").collect()
    )
    if bad or extra:
        raise ValueError(
            f"path mapping rejected: invalid positions {bad}, extra positions {[r[0] for r in extra]}"
        )
    return [r["path"] for r in report]
