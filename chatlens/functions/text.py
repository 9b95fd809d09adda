"""Text cleaning, tokenization and feature hashing for the sentiment model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.columns import ColumnOrName, as_column, bind_once

# Keywords used to collect the training posts, in removal order.
LABEL_WORDS = ("добре", "погано", "поганий")
HASH_WIDTH = 2000


def clean(text: ColumnOrName, label_words: Sequence[str] = LABEL_WORDS) -> Column:
    """Lowercase the text, then remove each label word in order, including matches inside longer words."""
    cleaned = F.lower(text)
    for word in label_words:
        cleaned = F.replace(cleaned, F.lit(word))
    return cleaned


def tokenize(cleaned_text: ColumnOrName) -> Column:
    """Split on every space, keeping leading and inner empty tokens but dropping trailing ones.

    An empty string yields one empty token, while a string of only spaces yields none.
    """

    def split_on_spaces(text: Column) -> Column:
        trimmed = F.rtrim(text)
        only_spaces = (trimmed == "") & (text != "")
        return F.when(only_spaces, F.array()).otherwise(F.split(trimmed, " "))

    return bind_once(as_column(cleaned_text), split_on_spaces)


@dataclass(frozen=True)
class Featurizer:
    """Text featurization settings that must match between training and serving. Saved with each model."""

    width: int = HASH_WIDTH
    label_words: tuple[str, ...] = LABEL_WORDS

    def tokens(self, text: ColumnOrName) -> Column:
        return tokenize(clean(text, self.label_words))

    def seen_text(self, text: ColumnOrName) -> Column:
        """Return the preprocessed text: the model's input tokens joined by single spaces."""
        return F.array_join(self.tokens(text), " ")

    def bucket(self, token: ColumnOrName) -> Column:
        """Map a token to its bucket using the SQL ``hash`` function.

        ``pyspark.ml.feature.HashingTF`` hashes a token's trailing bytes differently, so its buckets
        would be incompatible with existing models.
        """
        return F.pmod(F.hash(token), F.lit(self.width))

    def hashed(self, tokens: ColumnOrName) -> Column:
        return F.transform(tokens, lambda token: self.bucket(token))

    def buckets(self, text: ColumnOrName) -> Column:
        """Return one bucket per token, including duplicates, or null if the text is null."""
        return self.hashed(self.tokens(text))


DEFAULT_FEATURIZER = Featurizer()
