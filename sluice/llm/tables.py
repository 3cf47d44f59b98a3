"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared folder and read back.

    What follows reads the files instead of computing the rows again, and a lost executor costs no earlier work.
    """
    path = f"{run_folder(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
