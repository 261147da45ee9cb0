"""Identify a text's language by choosing the character model with the lowest cross-entropy.

Some model always scores best, even for gibberish or a language absent from the training data. Each
language therefore has a rejection threshold, calibrated on held-out texts, and a text is rejected
if its cross-entropy exceeds the threshold of the predicted language.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardline.llm.batches import map_slices
from wardline.llm.documents import (
    pack_columns,
    unpack_columns,
    sanitize_text,
    unpack_with_fields,
)
from wardline.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from wardline.sources.scratch import workspace

UNDETERMINED = "und"

# More distinct labels than this means the column holds something other than languages.
_MAX_LANGUAGES = 10_000

# One in this many training texts is held out to calibrate the rejection thresholds.
_CALIBRATION_FOLDS = 10

# Sampling noise shrinks with text length, but beyond about this many symbols topic variance dominates.
_VARIANCE_PLATEAU_LENGTH = 500

# Lower bound on the standard deviation of per-symbol surprisal, in bits.
_MIN_STDDEV = 2.0


def _relative_variance(length: np.ndarray | Column) -> np.ndarray | Column:
    """Return the relative variance of the cross-entropy for a text of the given length."""
    return 1 / length + 1 / _VARIANCE_PLATEAU_LENGTH


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their mean cross-entropy (``typical``) and the ``tolerance`` above it."""

    languages: list[str]
    models: list[CharacterModel]
    typical: np.ndarray
    tolerance: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns.

        They overwrite columns of the same name and depend only on ``text``. ``score`` is the
        predicted language's normalized likelihood; ties are broken by label in code point order.
        Texts that are null or have no letters are labelled ``und`` with score 0 and rejected. If
        there are no trained models, all other texts are also ``und`` but are not rejected.
        """
        return unpack_with_fields(
            pack_columns(docs), self._verdict()(sanitize_text("row.text"))
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, leaving the columns unchanged."""
        return unpack_columns(
            pack_columns(docs).where(
                ~self._verdict()(sanitize_text("row.text")).rejected
            )
        )

    def _verdict(self) -> Callable[[Column], Column]:
        @arrow_udf(
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        def predict_language(texts: pa.Array) -> pa.Array:
            return map_slices(self._judge, texts)

        return predict_language

    def _judge(self, texts: pa.Array) -> pa.Array:
        entropies, lengths = cross_entropies(texts, self.models)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_entropy = np.full(len(texts), np.nan)
        rejected = lengths == 0
        if self.models:
            has_letters = lengths > 0
            entropies = entropies[has_letters]
            lengths = lengths[has_letters]
            best = entropies.argmin(axis=1)
            labels[has_letters] = np.array(self.languages, object)[best]
            min_entropy[has_letters] = entropies.min(axis=1)
            excess_bits = (entropies - min_entropy[has_letters, None]) * lengths[
                :, None
            ]
            scores[has_letters] = 1 / np.exp2(-excess_bits).sum(axis=1)
            margin = self.tolerance[best] * np.sqrt(_relative_variance(lengths))
            rejected[has_letters] = (
                min_entropy[has_letters] > self.typical[best] + margin
            )
        predictions = {
            "lang_pred": pa.array(labels, pa.string()),
            "score": scores,
            "cross_entropy": pa.array(min_entropy, from_pandas=True),
            "rejected": rejected,
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_language_identifier(
    docs: DataFrame, false_rejection: float = 0.02
) -> LanguageIdentifier:
    """Fit a language identifier on the ``text`` and ``lang`` columns.

    Rows with a null or ``und`` label or without letters are ignored; duplicates are not removed.
    Thresholds are set enough standard deviations above the mean that, by Cantelli's inequality,
    each language's false rejection rate is at most ``false_rejection``. A language with no
    calibration texts rejects nothing. The models keep all their n-grams, at 16 to 32 bytes each,
    and are serialized with each task, so they must fit in the memory of every process.
    """
    labelled = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.where(col("lang") != UNDETERMINED)
    labels = labelled.select("lang").distinct().limit(_MAX_LANGUAGES + 1).collect()
    if len(labels) > _MAX_LANGUAGES:
        raise ValueError(f"The lang column has over {_MAX_LANGUAGES} distinct values")
    languages = sorted(row.lang for row in labels)
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    indexed = labelled.select(lang_index.cast("int").alias("number"), "text")
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0

    # Model 2n + 1 trains on all texts of language n; its calibration model 2n excludes the holdout.
    with_model_id = indexed.withColumn(
        "model", 2 * col("number") + is_holdout.cast("int")
    )
    model_ids = explode(sequence("model", col("model").bitwiseOR(1))).alias("model")
    counts = count_ngrams(with_model_id).select(model_ids, "hash", "count")
    with workspace(docs.sparkSession) as scratch:
        all_models = estimate_models(counts, 2 * len(languages), scratch)
    calibration_models = all_models[::2]
    models = all_models[1::2]

    means, stddevs = _calibrate(indexed.where(is_holdout), calibration_models)
    tolerance = stddevs * math.sqrt(1 / false_rejection - 1)
    trained_indices = [i for i, model in enumerate(models) if len(model.shares.hashes)]
    return LanguageIdentifier(
        [languages[i] for i in trained_indices],
        [models[i] for i in trained_indices],
        means[trained_indices],
        tolerance[trained_indices],
    )


def _calibrate(
    texts: DataFrame, models: list[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's mean cross-entropy and per-symbol standard deviation on its holdout."""

    def score_slice(text_slice: pa.Array) -> pa.Array:
        entropies, lengths = cross_entropies(text_slice, models)
        columns = [pa.array(list(entropies), pa.list_(pa.float64())), lengths]
        return pa.StructArray.from_arrays(columns, ["entropies", "length"])

    @arrow_udf("entropies array<double>, length long")
    def score_batch(batch: pa.Array) -> pa.Array:
        return map_slices(score_slice, batch)

    scored = unpack_with_fields(pack_columns(texts), score_batch("row.text")).where(
        col("length") > 0
    )
    entropy = col("entropies")[col("number")]
    weight = 1 / _relative_variance(col("length"))
    mean = F.sum(weight * entropy) / F.sum(weight)
    variance = (
        F.sum(weight * entropy * entropy) - mean * mean * F.sum(weight)
    ) / count("*")
    means = np.full(len(models), np.inf)
    stddevs = np.full(len(models), _MIN_STDDEV)
    for i, lang_mean, lang_variance in (
        scored.groupBy("number").agg(mean, variance).collect()
    ):
        means[i] = round(lang_mean, 6)
        stddevs[i] = round(math.sqrt(max(lang_variance, _MIN_STDDEV**2)), 6)
    return means, stddevs
