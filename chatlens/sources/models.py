"""Save and load sentiment models as Parquet tables with one row per tree, which any tool can inspect."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import DEFAULT_FEATURIZER, Featurizer
from chatlens.functions.trees import ROOT_ID, Node, Tree
from chatlens.operators.literals import create_literal_df
from chatlens.operators.sentiment import SentimentModel

# Model size is bounded by hyperparameters, not data volume: 30 trees of depth 6 have at most 3,810 nodes.
MAX_NODES = 1_000_000

# Tables without hash_width and label_words use the defaults. Per-node example counts are optional.
MODEL_SCHEMA = (
    "model_name string, tree_no int, weight double, hash_width int, label_words array<string>,"
    " nodes array<struct<node_id: int, bucket: int, threshold: double, left_id: int, right_id: int,"
    " prediction: double, examples: bigint>>"
)


class ModelNotFound(LookupError):
    """Raised when a table doesn't contain exactly one model matching the request."""


def models_to_dataframe(spark: SparkSession, *models: SentimentModel) -> DataFrame:
    """Serialize models to a DataFrame with ``MODEL_SCHEMA``."""
    tree_rows = [
        (
            model.name,
            tree_no,
            tree.weight,
            model.features.width,
            model.features.label_words,
            tree.nodes,
        )
        for model in models
        for tree_no, tree in enumerate(model.trees, start=1)
    ]
    return create_literal_df(spark, tree_rows, MODEL_SCHEMA).coalesce(1)


def save_model(spark: SparkSession, model: SentimentModel, path: str) -> None:
    """Save the model's trees, hash width and label words to a new directory."""
    models_to_dataframe(spark, model).write.parquet(path)


def load_models(
    spark: SparkSession, path: str, name: str | None = None
) -> list[SentimentModel]:
    """Load the models in a table, sorted by name and optionally filtered by ``name``."""
    table = spark.read.schema(MODEL_SCHEMA).parquet(path)
    return _deserialize_models(
        table if name is None else table.filter(F.col("model_name") == name), path
    )


def load_model(
    spark: SparkSession, path: str, name: str | None = None
) -> SentimentModel:
    """Load a single model. ``name`` may be omitted if the table contains only one."""
    models = load_models(spark, path, name)
    if len(models) != 1:
        expected = "one model" if name is None else f"a model called {name!r}"
        raise ModelNotFound(
            f"Expected {expected} in {path}, found {[model.name for model in models]}."
        )
    return models[0]


def import_mllib_model(
    spark: SparkSession, path: str, name: str, features: Featurizer = DEFAULT_FEATURIZER
) -> SentimentModel:
    """Import a ``GradientBoostedTreesModel`` saved by Spark's RDD-based MLlib, to serve it without retraining.

    It must have been trained on vectors from the JVM's ``mllib`` ``HashingTF``, whose hash buckets match ours.
    """
    metadata = (
        spark.read.json(
            f"{path}/metadata", "metadata struct<treeWeights: array<double>>"
        )
        .first()
        .metadata
    )
    if metadata is None or not metadata.treeWeights:
        raise ModelNotFound(f"{path} holds no tree ensemble of the RDD-based MLlib.")
    node = F.struct(
        F.col("nodeId").alias("node_id"),
        F.col("split.feature").alias("bucket"),
        F.col("split.threshold").alias("threshold"),
        F.col("leftNodeId").alias("left_id"),
        F.col("rightNodeId").alias("right_id"),
        F.when(F.col("isLeaf"), F.col("predict.predict")).alias("prediction"),
        F.lit(None).cast("bigint").alias("examples"),
    )
    trees = (
        spark.read.parquet(f"{path}/data")
        .groupBy("treeId")
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    )
    model_columns = {
        "model_name": F.lit(name),
        "tree_no": F.col("treeId") + 1,
        "weight": F.lit(metadata.treeWeights)[F.col("treeId")],
        "hash_width": F.lit(features.width),
        "label_words": F.lit(list(features.label_words)).cast("array<string>"),
    }
    (model,) = _deserialize_models(trees.withColumns(model_columns), path)
    return model


def _deserialize_models(table: DataFrame, path: str) -> list[SentimentModel]:
    settings_col = F.when(
        F.col("node_id") == ROOT_ID, F.struct("hash_width", "label_words")
    ).alias("settings")
    nodes = table.select("*", F.inline("nodes")).select(
        "model_name", "tree_no", "weight", settings_col, *Node._fields
    )
    rows = nodes.take(MAX_NODES + 1)
    if len(rows) > MAX_NODES:
        raise ValueError(
            f"{path} holds more than {MAX_NODES:,} tree nodes; load one model by its name."
        )

    trees_by_model = defaultdict(lambda: defaultdict(list))
    featurizers = defaultdict(lambda: DEFAULT_FEATURIZER)
    for model_name, tree_no, weight, settings, *node_fields in rows:
        trees_by_model[model_name][tree_no, weight].append(Node(*node_fields))
        if settings and settings.hash_width is not None:
            featurizers[model_name] = Featurizer(
                settings.hash_width, tuple(settings.label_words)
            )
    return [
        SentimentModel(
            model_name,
            tuple(
                Tree(weight, tuple(nodes))
                for (_, weight), nodes in sorted(trees_by_model[model_name].items())
            ),
            featurizers[model_name],
        )
        for model_name in sorted(trees_by_model)
    ]
