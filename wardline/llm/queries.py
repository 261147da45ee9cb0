"""Named queries that run the corpus operators on a directory of ``<table>.parquet`` tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from wardline.llm import embeddings, language, lines, mixing, passages, quality, simhash
from wardline.llm.bpe import ByteBpe
from wardline.llm.documents import assign_fold


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return ByteBpe.from_ranks(vocab_dir / "byte_bpe_multi_50k.tiktoken")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors at a cosine threshold of 0.98 and pick one to keep per cluster."""
    return embeddings.link_near_duplicates(read_table(spark, data_dir, "embeddings"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping first occurrences and reporting removals.

    ``has_repeats`` is true if a passage or the whole text was removed, not just short paragraphs.
    """
    deduped = passages.deduplicate_passages(_read_texts(spark, data_dir))
    has_repeats = (col("removed_chars") > col("short_chars")).alias("has_repeats")
    return deduped.select(
        "doc_id", has_repeats, "removed_chars", "short_chars", "removed", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = assign_fold(3).eqNullSafe(1)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(_read_texts(spark, data_dir), train_labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = load_multilingual_bpe().round_trip(_read_texts(spark, data_dir))
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping first occurrences."""
    return lines.deduplicate_lines(
        _read_texts(spark, data_dir), count_as="lines_removed"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate cluster."""
    clusters = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the corpus size."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = assign_fold(5).eqNullSafe(0)
    identifier = language.fit_language_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identifier.identify(_read_texts(spark, data_dir)).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )
