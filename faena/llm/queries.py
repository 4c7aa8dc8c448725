"""Queries over the tables of a training corpus.

Each takes the session and the folder with the tables, applies one operator to a whole table and returns one row per
document, page or conversation. Long results (spans, kept text) are given as counts and SHA-256 digests, which are
easy to compare between runs; the operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faena.llm import byte_classifier, byte_pairs, decontamination, licences, near_duplicates, personal_data, piece_encoding, quality_rules, repeated_text, url_reputation, vector_codes
from faena.llm.stored import stored

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = decontamination.span_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_sort(F.col("items").cast("array<string>"))).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take: by rule, else by the reputation of their hosts, learned from the labels of the documents they show."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    pages = url_reputation.with_outcomes(pages, _table(spark, folder, "labels"))
    return url_reputation.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: fixed limits first, then rules learned from the labelled ones."""
    documents = _table(spark, folder, "documents")
    rules = quality_rules.learn_rules(documents, _table(spark, folder, "labels"))
    statistics = F.col("statistics")
    failed = quality_rules.base_failed(statistics)
    return quality_rules.with_statistics(documents, ["doc_id"]).select(
        "doc_id",
        *[statistics[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & rules.keeps(statistics)).alias("kept"),
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, by phrases and by whole notices; `score` is the best notice's share."""
    found = licences.scan_licences(_table(spark, folder, "documents"))
    start, named = F.col("phrases.start"), F.array_distinct(F.col("phrases.label"))
    labels = F.array_union(named, F.col("notices.licence"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or credentials."""
    documents = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.learn_field(documents))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.PATTERN_KINDS],
        F.sha2(written("pattern_spans"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a classifier that reads its bytes."""
    documents = _table(spark, folder, "documents")
    network = byte_classifier.learn_quality(documents, _table(spark, folder, "labels"))
    return byte_classifier.score_quality(documents, network).select(
        "doc_id",
        byte_classifier.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    found = repeated_text.remove_repeated_text(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same, by their two-word shingles, and which one of each group to keep."""
    found = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), shingle_words=2)
    return found.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    table = piece_encoding.PieceTable.of_model(piece_encoding.default_model())
    found = piece_encoding.encode_documents(_table(spark, folder, "documents"), table)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "same")


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-pair tokens of each document and the text that they decode to, as digests."""
    vocabulary = byte_pairs.PairVocabulary.of_file(byte_pairs.default_vocabulary())
    encoded = byte_pairs.encode_documents(_table(spark, folder, "documents"), vocabulary)
    return byte_pairs.decode_documents(encoded, vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The short code of each embedding, its error, and the error of all embeddings of its label."""
    codes, codebooks = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    codes = stored(codes, "vector_codes")
    totals = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )
