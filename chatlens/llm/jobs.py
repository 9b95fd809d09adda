"""Job entry points that run each operator with default settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import bpe, language_id, quality, token_files, warc
from chatlens.llm.decontamination import find_contamination
from chatlens.llm.near_dedup import find_duplicate_clusters
from chatlens.llm.passage_dedup import find_repeated_passages
from chatlens.llm.spans import count_span_bytes
from chatlens.llm.suffix_dedup import remove_repeats
from chatlens.llm.tables import held_out, read_documents, read_table
from chatlens.llm.winnowing import fingerprint_documents
from chatlens.workspace import new_scratch_path

END_OF_DOCUMENT_ID = 2
GOOD_QUALITY_SCORE = 0.3


def exact_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal stats and a hash of the remaining text."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        count_span_bytes(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, returning one row per (document, item) pair."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging all but the lowest ID in each cluster as duplicates."""
    clusters = find_duplicate_clusters(read_documents(spark, data_dir))
    return clusters.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions in the text."""
    return fingerprint_documents(read_documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words that nearly duplicate earlier text, and its text without them."""
    return find_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("passages").cast("bigint").alias("n_passages"),
        count_span_bytes(F.col("passages")).alias("n_removed"),
        "passages",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranker trained without the labels of the 20% holdout set."""
    documents = read_documents(spark, data_dir)
    ranker = quality.fit_from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return quality.score_documents(documents, ranker).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
        "strength",
        "selected",
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC files, read them back and return each record's metadata."""
    output = output or new_scratch_path(spark, "web-archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output)
    records = warc.read_archives(spark, output, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tokenised corpus, read it back and return each document's offset, token count and checksum."""
    output = output or new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output, END_OF_DOCUMENT_ID
    )
    stored = token_files.read_token_files(spark, output)
    return stored.select(
        "doc_id",
        "start",
        "n_tokens",
        token_files.checksum("token_ids").alias("ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the token IDs and decoded text."""
    results = read_documents(spark, data_dir).select(
        "doc_id", bpe.ByteLevelBpe(spark).round_trip("text").alias("trip")
    )
    return results.select(
        "doc_id",
        F.size("trip.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("trip.token_ids").cast("array<string>"), ","), 256
        ).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% holdout set."""
    documents = read_documents(spark, data_dir)
    model = language_id.fit_language_identifier(documents.filter(~held_out()))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
