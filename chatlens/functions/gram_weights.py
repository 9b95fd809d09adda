"""Column functions that sum language weights over a text's character n-grams."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.words import SCRIPT_FOLDS

# A code point has 21 bits, so an n-gram of up to three characters fits in one 64-bit integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


class GramScorer(NamedTuple):
    """UDFs over an array of words. Both return null if none of the words' n-grams appear in any profile."""

    scores: Callable[[Column], Column]
    best_language: Callable[[Column], Column]


def encode_gram(gram_col: str) -> Column:
    first, second, third = (
        F.ascii(F.substring(gram_col, pos, 1)).cast("bigint") for pos in (1, 2, 3)
    )
    return (
        first
        + F.shiftleft(second, _CODE_POINT_BITS)
        + F.shiftleft(third, 2 * _CODE_POINT_BITS)
    )


def build_gram_scorer(
    load_weights: Callable[[], Iterable[pa.RecordBatch]], languages: Sequence[str]
) -> GramScorer:
    """Build Arrow UDFs that score texts against each language's n-gram weights.

    ``load_weights`` is called inside tasks and returns batches of ``lang, code, weight``, ideally grouped
    by language. Scores follow the order of ``languages``, and ties go to the earlier language. Each distinct
    word in an Arrow batch is scored once. The UDFs don't reference this package, so it doesn't need to be
    installed on executors.
    """
    lang_names = pa.array(languages, pa.string())
    lang_to_idx = {lang: idx for idx, lang in enumerate(languages)}

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the score matrix and a mask of the texts with no known n-grams."""
        scores = np.zeros((len(lang_names) + 1, len(texts)), np.int64)
        words = texts.flatten().dictionary_encode()
        if not len(words):
            return scores[:-1].T, scores[-1] == 0
        # N-grams that span two words never appear in a profile, so they have zero weight.
        joined_words = f" {' '.join(words.dictionary.to_numpy(zero_copy_only=False))}  "
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        for first, last, replacement in SCRIPT_FOLDS:
            code_points[(first <= code_points) & (code_points <= last)] = ord(
                replacement
            )
        unigrams = code_points[:-2]
        bigrams = unigrams | code_points[1:-1] << _CODE_POINT_BITS
        grams = pa.array(
            np.column_stack(
                [unigrams, bigrams, bigrams | code_points[2:] << 2 * _CODE_POINT_BITS]
            ).ravel()
        ).dictionary_encode()
        gram_ids, word_ids = (
            encoded.indices.to_numpy().astype(np.intp) for encoded in (grams, words)
        )
        word_offsets = 3 * np.flatnonzero(unigrams == _SPACE)
        nonempty_rows, text_offsets = np.unique(
            texts.value_parent_indices(), return_index=True
        )

        def accumulate_weights(totals: np.ndarray, gram_weights: np.ndarray) -> None:
            word_weights = np.add.reduceat(
                gram_weights[gram_ids], word_offsets, dtype=np.int64
            )
            totals[nonempty_rows] += np.add.reduceat(
                word_weights[word_ids], text_offsets
            )

        # Profile n-grams absent from these texts map to index -1, an extra slot that is never read.
        known_mask = np.zeros(len(grams.dictionary) + 1, np.int32)
        for batch in load_weights():
            gram_indices = (
                pc.index_in(batch["code"], grams.dictionary).fill_null(-1).to_numpy()
            )
            known_mask[gram_indices] = 1
            lang_runs = pc.run_end_encode(batch["lang"])
            for lang, (start, stop) in zip(
                lang_runs.values.to_pylist(),
                pairwise([0, *lang_runs.run_ends.to_pylist()]),
            ):
                lang_weights = np.zeros_like(known_mask)
                lang_weights[gram_indices[start:stop]] = batch["weight"][
                    start:stop
                ].to_numpy()
                accumulate_weights(scores[lang_to_idx[lang]], lang_weights)
        accumulate_weights(scores[-1], known_mask)
        return scores[:-1].T, scores[-1] == 0

    @F.arrow_udf("array<bigint>")
    def language_scores(texts: pa.Array) -> pa.Array:
        scores, unknown_mask = score_batch(texts)
        offsets = np.arange(len(texts) + 1) * len(lang_names)
        return pa.ListArray.from_arrays(
            offsets, scores.ravel(), mask=pa.array(unknown_mask)
        )

    @F.arrow_udf("string")
    def best_language(texts: pa.Array) -> pa.Array:
        scores, unknown_mask = score_batch(texts)
        if unknown_mask.all():
            return pa.nulls(len(texts), pa.string())
        return lang_names.take(pa.array(scores.argmax(axis=1), mask=unknown_mask))

    return GramScorer(language_scores, best_language)
