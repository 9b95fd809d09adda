"""Enrich envelopes with sentiment and language, using the same logic for batch and streaming."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.envelopes import ENVELOPE_FIELDS
from chatlens.operators.language import LanguageDetector
from chatlens.operators.sentiment import SentimentModel

_STRING_FIELDS = ("text", *ENVELOPE_FIELDS[1:], "lang")
ENRICHED_FIELDS = (*_STRING_FIELDS, "sentiment")
ENRICHED_SCHEMA = (
    ", ".join(f"{name} string" for name in _STRING_FIELDS) + ", sentiment double"
)


@dataclass(frozen=True)
class Enricher:
    """Renames ``message`` to ``text`` and adds ``sentiment``, ``model_name`` and, given a detector, ``lang``.

    Language is detected on the raw text and sentiment is scored on the cleaned text. Rows without text
    are kept, with language ``unknown`` and null sentiment.
    """

    model: SentimentModel
    detector: LanguageDetector | None = None

    def __call__(self, envelopes: DataFrame) -> DataFrame:
        df = envelopes.withColumnRenamed("message", "text")
        if self.detector:
            df = self.detector.label(df, "text")
        return df.withColumns(
            {
                "sentiment": self.model.sentiment("text"),
                "model_name": F.lit(self.model.name),
            }
        )
