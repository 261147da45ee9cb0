"""Score document quality with gradient-boosted trees over document-level text features.

The features need no word lists, so they work for any language with whitespace-delimited words.
"""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, shiftrightunsigned, xxhash64

from wardline.llm import batches
from wardline.llm.batches import (
    Words,
    code_points,
    segment_ids,
    hash_int64,
    split_words,
    segment_sums,
)
from wardline.llm.boosting import GradientBooster, TreeEnsemble
from wardline.llm.documents import sanitize_text
from wardline.sources.scratch import materialize

_CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "comma",
    "exclamation",
    "symbol",
)
_PUNCTUATION_CLASSES = {
    ".": "stop",
    "?": "stop",
    "。": "stop",
    ",": "comma",
    ";": "comma",
    "!": "exclamation",
}

FEATURE_NAMES = (
    "characters",
    *[f"{char_class}_share" for char_class in _CHARACTER_CLASSES],
    "doubled_character_share",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "capitalised_word_share",
    "doubled_word_share",
    "top_word_share",
    "distinct_word_share",
    "distinct_pair_share",
    "distinct_run_share",
    "lines",
    "words_per_line",
    "stopped_line_share",
    "distinct_line_share",
)


def extract_features(text: Column | str) -> Column:
    """Return a text's feature vector, in ``FEATURE_NAMES`` order.

    Null text is treated as empty, and a ratio with a zero denominator is 0.
    """

    @arrow_udf("array<float>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        return batches.map_slices(_extract_features_batch, texts)

    return text_statistics(sanitize_text(text))


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        char_class = "upper" if character.isupper() else "lower"
    elif character.isdigit() or character.isspace():
        char_class = "digit" if character.isdigit() else "space"
    else:
        char_class = _PUNCTUATION_CLASSES.get(character, "symbol")
    return _CHARACTER_CLASSES.index(char_class)


def _segment_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return segment_sums(values, bounds, np.int64) / np.maximum(np.diff(bounds), 1)


def _extract_features_batch(texts: pa.Array) -> pa.Array:
    char_codes, bounds = code_points(texts)
    char_classes = batches.map_characters(char_codes, _classify_character, np.uint8)
    words = split_words(char_codes, bounds)
    features = {
        **_character_features(char_codes, char_classes, bounds),
        **_word_features(words, char_classes),
        **_line_features(words, char_classes),
    }
    matrix = np.stack([features[name] for name in FEATURE_NAMES], axis=1).astype(
        np.float32
    )
    return batches.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURE_NAMES)
    )


def _character_features(
    char_codes: np.ndarray, char_classes: np.ndarray, bounds: np.ndarray
) -> dict:
    ratios = {
        f"{name}_share": _segment_means(char_classes == i, bounds)
        for i, name in enumerate(_CHARACTER_CLASSES)
    }
    repeat_ratio = _segment_means(_equals_previous(char_codes, bounds), bounds)
    return {
        "characters": np.diff(bounds) - 1,
        **ratios,
        "doubled_character_share": repeat_ratio,
    }


def _equals_previous(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    is_repeat = values == np.roll(values, 1)
    is_repeat[bounds[bounds < len(values)]] = False
    return is_repeat


def _word_features(words: Words, char_classes: np.ndarray) -> dict:
    bounds = words.text_bounds
    lengths = words.ends - words.starts
    mean = partial(_segment_means, bounds=bounds)
    letter_cumsum = batches.lengths_to_offsets(
        char_classes <= _CHARACTER_CLASSES.index("upper")
    )
    distinct_ratio, top_ratio = _diversity_ratios(words.hashes, bounds)
    return {
        "words": np.diff(bounds),
        "mean_word_length": mean(lengths),
        "short_word_share": mean(lengths <= 3),
        "long_word_share": mean(lengths >= 15),
        "letterless_word_share": mean(
            letter_cumsum[words.ends] == letter_cumsum[words.starts]
        ),
        "capitalised_word_share": mean(
            char_classes[words.starts] == _CHARACTER_CLASSES.index("upper")
        ),
        "doubled_word_share": mean(_equals_previous(words.hashes, bounds)),
        "top_word_share": top_ratio,
        "distinct_word_share": distinct_ratio,
        "distinct_pair_share": _distinct_ngram_ratio(words, 2),
        "distinct_run_share": _distinct_ngram_ratio(words, 5),
    }


def _line_features(words: Words, char_classes: np.ndarray) -> dict:
    bounds = np.searchsorted(words.line_bounds, words.text_bounds)
    last_char_idx = words.ends[words.line_bounds[1:] - 1] - 1
    line_hashes = hash_int64(segment_sums(words.hashes, words.line_bounds, np.uint64))
    return {
        "lines": np.diff(bounds),
        "words_per_line": _segment_means(np.diff(words.line_bounds), bounds),
        "stopped_line_share": _segment_means(
            char_classes[last_char_idx] == _CHARACTER_CLASSES.index("stop"), bounds
        ),
        "distinct_line_share": _diversity_ratios(line_hashes, bounds)[0],
    }


def _diversity_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct-value ratio and the relative frequency of its mode."""
    segment_idx = segment_ids(bounds).view(np.uint64)
    packed_keys, counts = np.unique(
        segment_idx << 40 | hashes >> 24, return_counts=True
    )
    segment_idx = (packed_keys >> 40).view(np.int64)
    max_counts = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(max_counts, segment_idx, counts)
    sizes = np.maximum(np.diff(bounds), 1)
    return np.bincount(segment_idx, minlength=len(sizes)) / sizes, max_counts / sizes


def _distinct_ngram_ratio(words: Words, n: int) -> np.ndarray:
    counts = np.maximum(np.diff(words.text_bounds) - n + 1, 0)
    ngram_hashes = batches.rolling_hashes(words.hashes, n)[
        batches.concat_ranges(words.text_bounds[:-1], counts)
    ]
    return _diversity_ratios(ngram_hashes, batches.lengths_to_offsets(counts))[0]


def fit_quality_model(
    examples: DataFrame,
    max_examples: int = 50_000,
    booster: GradientBooster = GradientBooster(),
) -> TreeEnsemble:
    """Train a tree ensemble on rows of ``doc_id``, ``statistics`` and a ``label`` in [0, 1].

    Samples at most ``max_examples`` rows, taking the lowest hashes so that runs are reproducible.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id", "statistics"), 11) / 2**53
    # Prefilter so that each task does not send its own ``max_examples`` rows to the top-k merge.
    candidates = examples.filter(
        sample_key * examples.count() <= 1.2 * max_examples + 100
    )
    sample = (
        candidates.orderBy(sample_key)
        .limit(max_examples)
        .select("statistics", "label")
        .toArrow()
    )
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return booster.fit(features, sample["label"].to_numpy())


def quality_score(model: TreeEnsemble, features: Column) -> Column:
    """Predict the probability of label 1 from the output of :func:`extract_features`."""

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                batch.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
            )
        )

    return score(features)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    booster: GradientBooster = GradientBooster(),
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for each row of ``docs``.

    ``labels`` provides a binary ``quality`` for some ids, and the model is trained on at most
    ``max_examples`` labelled rows. Scores depend only on the text, and null text is scored as
    empty. Labels with a null id or value are ignored, and multiple labels for one id are averaged.
    If there are no labels, every score is 0.5.
    """
    features = materialize(
        docs.select("doc_id", extract_features("text").alias("statistics"))
    )
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    model = fit_quality_model(
        features.join(mean_labels, "doc_id"), max_examples, booster
    )
    scored = features.select(
        "doc_id", quality_score(model, col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
