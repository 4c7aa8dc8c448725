"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faena import session


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once and read back: a lost executor repeats nothing before this point."""
    path = session.scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
