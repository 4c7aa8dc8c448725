"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the session, the documents that its predecessor kept and the folder with the other tables, and
returns documents with the same columns; the last returns token ids. `run` writes every stage's result to the
cluster's shared folder and reads it again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faena import session
from faena.llm import decontamination, near_duplicates, personal_data, piece_encoding, quality_rules


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop what fixed limits or rules learned from the labelled documents reject."""
    return quality_rules.keep_good(documents, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_near_duplicate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 % or more."""
    return near_duplicates.keep_one_of_each(documents)


def remove_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.remove_contaminated(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials in the texts by the names of their kinds."""
    return personal_data.mask_personal_data(documents, personal_data.learn_field(documents))


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every text that is left."""
    table = piece_encoding.PieceTable.of_model(piece_encoding.default_model())
    return piece_encoding.encode_documents(documents, table)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = session.scratch_path(spark, name.replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
