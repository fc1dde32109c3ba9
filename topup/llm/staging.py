"""Intermediate tables in the shared folder of the cluster.

Writing a step and reading it back cuts its lineage: a lost executor then costs a
reread of finished files instead of the whole chain of steps before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from topup.session import new_run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read back."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
