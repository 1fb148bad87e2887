"""Work tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwise.session import new_run_id, workspace_dir


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one call, below the shared work folder."""
    return workspace_dir(spark, "llm", f"{name}-{new_run_id()}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps start from the files, so a lost executor costs them nothing
    that came before, and the planner knows the table's size. Work tables hold
    mostly text and hashes, which zstd packs more tightly than the default.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
