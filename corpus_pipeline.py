"""From raw documents to token ids: the stages that prepare a corpus for training a language model.

Each stage consumes the full output of the previous one. All but the last preserve the schema of ``documents``,
including any extra columns. Empty input produces empty output, and long texts are never truncated.

Run it as ``corpus_pipeline.py <data folder> <new output folder>``. After an interruption, add ``--resume``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import bpe, decontamination, language_id, near_dedup, passage_dedup
from chatlens.llm.tables import held_out, read_documents, read_table
from chatlens.session import get_session
from chatlens.sources import files
from chatlens.workspace import new_scratch_path, store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the corpus's tags.

    This removes null and empty texts. A row's own tag or id, even if null or duplicated, doesn't determine whether
    it is kept. If the corpus has no tags to train on, every document that contains a letter is kept.
    """
    return language_id.filter_by_language(
        docs, language_id.fit_language_identifier(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each cluster.

    Null and blank texts form one cluster. Rows with a null id are kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that duplicate earlier text, and drop documents left empty.

    Null texts, short texts and rows with a null id are unchanged. Duplicate rows have the same passages removed.
    """
    return passage_dedup.remove_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``, regardless of their id.

    Null or empty texts and benchmark items never match.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``. ``round_trip`` flags whether they decode back to it. Null counts as empty."""
    return docs.select(
        "doc_id", "text", bpe.ByteLevelBpe(spark).round_trip("text").alias("trip")
    ).select(
        "doc_id",
        "trip.token_ids",
        F.size("trip.token_ids").cast("bigint").alias("n_tokens"),
        (F.col("trip.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``<output>/<name>`` as Parquet and reading it back.

    With ``resume``, skip the stages that an earlier run on the same input completed in ``output``. Existing output
    is never deleted: a stage whose directory already exists is written to ``<name>-2``, ``<name>-3`` and so on.
    """
    output = output or new_scratch_path(spark, "corpus-pipeline")
    if not resume and any(
        files.exists(spark, f"{output}/{name}") for name, _ in STAGES
    ):
        raise FileExistsError(
            f"{output} holds an earlier run; resume it or name a new folder."
        )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        latest_path, next_path = _get_attempt_paths(spark, f"{output}/{name}")
        if resume and latest_path and files.exists(spark, f"{latest_path}/_SUCCESS"):
            docs = spark.read.parquet(latest_path)
        else:
            docs = store(stage(spark, docs, sf_dir), next_path)
            resume = False
    return docs


def _get_attempt_paths(spark: SparkSession, folder: str) -> tuple[str | None, str]:
    """Return the output paths of a stage's latest attempt, if any, and of its next attempt."""
    latest_path, next_path, attempt = None, folder, 1
    while files.exists(spark, next_path):
        attempt += 1
        latest_path = next_path
        next_path = f"{folder}-{attempt}"
    return latest_path, next_path


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on with the interrupted run in that folder",
    )
    args = parser.parse_args()
    tokens = run(
        get_session("chatlens corpus pipeline"), args.data, args.output, args.resume
    )
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
