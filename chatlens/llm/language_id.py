"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed byte n-grams. A within-family classifier is trained on only two
related languages, so its weights focus on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import as_column, with_pushdown_barrier
from chatlens.functions.draws import uniform
from chatlens.llm.arrays import slice_by_text_size
from chatlens.llm.gram_counts import compute_gram_profiles
from chatlens.operators.literals import create_literal_df
from chatlens.operators.ordering import get_shuffle_partitions, top_n_per_group
from chatlens.workspace import cached

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000
MIN_SCORE = 0.65
# Each classifier has 16 KB of weights, so this caps the model at 64 MB.
MAX_CLASSIFIERS = 4096

# ISO 639-1 codes by language family or branch. Each unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_GRAM_BYTES = 4
_BUCKET_BITS = 12
_EPOCHS = 12
# Augment the training data with prefixes of these character lengths, because short texts are hardest to classify.
_SHORT_SAMPLE_LENGTHS = (12, 40)
# Sigmoid slope for converting a margin to a confidence: the training target margin of 1 maps to 99.8%.
_CONFIDENCE_SLOPE = 6.0

ClassifierKey = tuple[str, str, str]
"""A classifier's scope (a family name, or "" for the family-level stage) and its two class labels."""


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Trained languages (``families``) and SVM weights (``machines``). A positive margin predicts the first class."""

    families: Mapping[str, Sequence[str]]
    machines: Mapping[ClassifierKey, np.ndarray]

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, using the full text as the only input.

        The score (0 to 1) is the product of the predicted class's lowest pairwise confidence at each stage. Ties go
        to the first code. Returns ``und`` and 0 if the text is null or has no letters, or if the model is empty.
        """
        families = dict(self.families)
        broadcast = spark.sparkContext.broadcast(dict(self.machines))

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            languages = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for chunk in slice_by_text_size(texts, row_bytes=2048) if families else ():
                rows = np.flatnonzero(texts[chunk].is_valid())
                predictions = _predict_languages(
                    _extract_features(texts[chunk].take(rows)),
                    families,
                    broadcast.value,
                )
                languages[chunk.start + rows], scores[chunk.start + rows] = predictions
            return pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
            )

        return identify_language(F.when(_has_letter(text), as_column(text)))


def fit_language_identifier(
    documents: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using at most ``examples_per_language`` rows per class for each classifier.

    Rows are sampled by a hash of ``doc_id`` and ``text``, and deduplicated. Rows with no language or no letters are
    ignored. A tag such as ``pt-BR`` belongs to the family of ``pt``. Each classifier is fitted within a single task.
    """
    spark = documents.sparkSession
    with cached(_sample_per_language(documents, examples_per_language)) as sample:
        family_by_code = {
            code: family for family, codes in families.items() for code in codes
        }
        by_family: dict[str, list[str]] = {}
        for (lang,) in sorted(sample.select("lang").distinct().collect()):
            code = lang.split("-")[0].lower()
            by_family.setdefault(family_by_code.get(code, f"only {code}"), []).append(
                lang
            )
        by_family = dict(sorted(by_family.items()))

        scopes = {"": by_family} | {
            family: {lang: [lang] for lang in langs}
            for family, langs in by_family.items()
        }
        classifiers = [
            (scope, *pair)
            for scope, classes in scopes.items()
            for pair in combinations(classes, 2)
        ]
        if len(classifiers) > MAX_CLASSIFIERS:
            raise ValueError(
                f"These languages need {len(classifiers)} machines; group them into more even families."
            )
        labels = [
            (lang, classifier_id, sign)
            for classifier_id, (scope, *classes) in enumerate(classifiers)
            for class_name, sign in zip(classes, (1, -1))
            for lang in scopes[scope][class_name]
        ]
        examples = sample.join(
            F.broadcast(
                create_literal_df(spark, labels, "lang string, machine int, sign int")
            ),
            "lang",
        )
        examples = examples.repartition(
            min(get_shuffle_partitions(spark), 4 * len(classifiers) + 1), "machine"
        )
        training_set = top_n_per_group(
            examples, ["machine", "sign"], ["turn", "lang"], examples_per_language
        )
        fitted = (
            training_set.groupBy("machine")
            .applyInArrow(_fit_classifier, "machine int, weights binary")
            .collect()
        )
    return LanguageIdentifier(
        by_family,
        {classifiers[i]: np.frombuffer(weights, np.float32) for i, weights in fitted},
    )


def identify_languages(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, even with null or duplicate IDs. No shuffle."""
    prediction = model.predict(documents.sparkSession, "text").alias("prediction")
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageIdentifier,
    min_score: float = MIN_SCORE,
    wanted: Sequence[str] = (),
) -> DataFrame:
    """Return the unchanged rows whose predicted language scores at least ``min_score`` and is in ``wanted``, if given.

    An empty model has no basis for rejecting a text, so if ``wanted`` is also empty, all rows with a letter are kept.
    """
    if not (model.families or wanted):
        return documents.filter(_has_letter("text"))
    prediction = with_pushdown_barrier(
        model.predict(documents.sparkSession, "text")
    ).alias("prediction")
    scored = documents.select(F.struct("*").alias("row"), prediction)
    predicted_lang = F.col("prediction.lang_pred")
    is_allowed = (
        predicted_lang.isin(*wanted) if wanted else predicted_lang != UNDETERMINED
    )
    return scored.filter(is_allowed & (F.col("prediction.score") >= min_score)).select(
        "row.*"
    )


def _has_letter(text: Column | str) -> Column:
    return as_column(text).rlike(r"\p{L}")


def _sample_per_language(documents: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` texts per language, ranked in ``turn``. Downsample common languages before the shuffle."""
    labelled = documents.filter(F.col("lang") != UNDETERMINED).filter(
        _has_letter("text")
    )
    labelled = labelled.select(
        "lang",
        "text",
        uniform(F.xxhash64("doc_id", "text"), "language-id").alias("draw"),
    )
    counts = labelled.groupBy("lang").count().limit(MAX_CLASSIFIERS + 2).collect()
    if len(counts) > MAX_CLASSIFIERS + 1:
        raise ValueError(f"lang has more than {MAX_CLASSIFIERS + 1} values.")
    rates = [(lang, (2 * size + 100) / row_count) for lang, row_count in counts]
    rates = F.broadcast(
        create_literal_df(documents.sparkSession, rates, "lang string, rate double")
    )
    downsampled = labelled.join(rates, "lang").filter("draw < rate").distinct()
    return top_n_per_group(downsampled, ["lang"], ["draw"], size).select(
        "lang", "text", F.col("place").alias("turn")
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    return compute_gram_profiles(padded, _GRAM_BYTES, _BUCKET_BITS)


def _fit_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("sign", "ascending"), ("place", "ascending")])
    full_texts = examples["text"].combine_chunks()
    texts = pa.concat_arrays(
        [
            full_texts,
            *(pc.utf8_slice_codeunits(full_texts, 0, n) for n in _SHORT_SAMPLE_LENGTHS),
        ]
    )
    dense = (
        row
        for chunk in slice_by_text_size(texts, row_bytes=2048)
        for row in _extract_features(texts[chunk])
    )
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    weights = fit_svm(
        vectors, np.resize(examples["sign"].to_numpy(), len(texts)), 1 << _BUCKET_BITS
    )
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def fit_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008).

    ``vectors`` are sparse (indices, values) pairs with unit norm. Class weights are balanced.
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(labels))
    costs = len(labels) / (
        2 * np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    )
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)):
            (indices, values), label, dual = vectors[i], labels[i], duals[i]
            duals[i] = min(
                max(dual + 1 - label * (weights[indices] @ values), 0), costs[i]
            )
            if duals[i] != dual:
                weights[indices] += (duals[i] - dual) * label * values
    return weights


def _predict_languages(
    features: np.ndarray,
    families: Mapping[str, Sequence[str]],
    classifiers: Mapping[ClassifierKey, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    languages = np.empty(len(features), object)
    family_indices, scores = _predict_one_vs_one(
        features, "", list(families), classifiers
    )
    for family_index, (family, members) in enumerate(families.items()):
        if len(rows := np.flatnonzero(family_indices == family_index)):
            lang_indices, confidence = _predict_one_vs_one(
                features[rows], family, members, classifiers
            )
            languages[rows], scores[rows] = (
                np.array(members, object)[lang_indices],
                scores[rows] * confidence,
            )
    return languages, scores


def _predict_one_vs_one(
    features: np.ndarray,
    scope: str,
    classes: Sequence[str],
    classifiers: Mapping[ClassifierKey, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most-voted class index and its minimum pairwise confidence. The higher minimum breaks ties."""
    votes = np.zeros((len(classes), len(features)))
    min_confidence = np.ones((len(classes), len(features)))
    for i, j in combinations(range(len(classes)), 2):
        margins = np.einsum(
            "ij,j->i",
            features,
            classifiers[scope, classes[i], classes[j]],
            dtype=np.float64,
        )
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE * margins / 2)) / 2
        for class_index, class_confidence in ((i, confidence), (j, 1 - confidence)):
            votes[class_index] += class_confidence > 0.5
            min_confidence[class_index] = np.minimum(
                min_confidence[class_index], class_confidence
            )
    predictions = (votes + min_confidence / 2).argmax(axis=0)
    return predictions, min_confidence[predictions, np.arange(len(features))]
