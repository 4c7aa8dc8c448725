"""Reads of the five exported tables, each with its declared schema.

A file whose columns do not fit the declared types is rejected by the Parquet
reader instead of being coerced, so a changed export fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faena import schemas


def table_path(root: str, name: str) -> str:
    """Location of one exported table below an export folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def projects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "projects", schemas.PROJECTS)


def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "field_catalog", schemas.FIELD_CATALOG)


def issue_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_pages", schemas.ISSUE_PAGES)


def issue_comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_comments", schemas.ISSUE_COMMENTS)


def issue_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "issue_changes", schemas.ISSUE_CHANGES)
