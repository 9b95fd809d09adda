"""A model registry for publishing trained models to running scorers."""

from pyspark.sql import SparkSession

from chatlens.operators.sentiment import SentimentModel
from chatlens.sources.models import load_model, models_to_dataframe
from chatlens.stores.loads import AppendTable, Load


class ModelRegistry:
    """A file-based registry that serves the most recently promoted model."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._table = AppendTable(spark, path)
        self._loaded: dict[Load, SentimentModel] = {}

    def promote(self, model: SentimentModel) -> None:
        """Atomically promote ``model``, unless the latest version has the same fingerprint and name."""
        if not self.is_latest(model):
            self._table.append(
                self._edition(self._table.next_number, model),
                models_to_dataframe(self._table.spark, model),
            )

    def is_latest(self, model: SentimentModel) -> bool:
        self._table.refresh()
        return any(
            load.name == self._edition(load.number, model)
            for load in self._table.loads[-1:]
        )

    def latest(self) -> SentimentModel | None:
        """Return the latest model promoted by any process, if any. It is cached until the next promotion."""
        self._table.refresh()
        if not self._table.loads:
            return None
        latest_load = self._table.loads[-1]
        if latest_load not in self._loaded:
            self._loaded = {
                latest_load: load_model(self._table.spark, latest_load.path)
            }
        return self._loaded[latest_load]

    @staticmethod
    def _edition(version: int, model: SentimentModel) -> str:
        return f"{version}-{model.fingerprint}-{model.name}"
