"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most `most` labelled documents (`doc_id`, `text`, `quality`), the same ones every time.

    Those are taken whose ids hash lowest. Labels that are null, or contradict each other for one id, are left out.
    Where an id repeats among the documents, the least text stands for it.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where(F.col("quality") == F.col("most"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .select("doc_id", "quality")
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return labelled.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
