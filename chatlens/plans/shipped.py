"""Loaders for the models and language profiles bundled with a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators.enrichment import Enricher
from chatlens.operators.language import LanguageDetector
from chatlens.operators.sentiment import SentimentModel
from chatlens.sources.models import load_model, load_models
from chatlens.sources.profile_files import load_detector, read_profiles
from chatlens.sources.tables import table_path

CURRENT_MODEL_NAME = "current"
PREVIOUS_MODEL_NAME = "previous"


def load_bundled_model(
    spark: SparkSession, data_dir: str, name: str = CURRENT_MODEL_NAME
) -> SentimentModel:
    return load_model(spark, table_path(data_dir, "model_trees"), name)


def load_bundled_models(spark: SparkSession, data_dir: str) -> list[SentimentModel]:
    return load_models(spark, table_path(data_dir, "model_trees"))


def load_bundled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_profiles(spark, table_path(data_dir, "language_profiles"))


def load_bundled_detector(spark: SparkSession, data_dir: str) -> LanguageDetector:
    return load_detector(spark, table_path(data_dir, "language_profiles"))


def load_bundled_enricher(spark: SparkSession, data_dir: str) -> Enricher:
    return Enricher(
        load_bundled_model(spark, data_dir), load_bundled_detector(spark, data_dir)
    )
