"""Corpus operators exposed as ``(spark, data_dir)`` queries that return counts and digests instead of full texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.llm import mixing
from tripmesh.llm.documents import text_or_empty
from tripmesh.llm.expressions import covered_length, words
from tripmesh.llm.near_dedup import near_duplicate_groups
from tripmesh.llm.neighbours import GraphIndex
from tripmesh.llm.packing import pack_pieces
from tripmesh.llm.personal_data import DETECTORS
from tripmesh.llm.quality import quality_report
from tripmesh.llm.sanitise import sanitise
from tripmesh.llm.substring_dedup import remove_repeated_windows
from tripmesh.llm.suffix_dedup import remove_earlier_strings
from tripmesh.llm.tokens import tokenise, get_tokenizer_path
from tripmesh.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows and a digest of the remaining words."""
    cleaned = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2(F.array_join(words(text_or_empty()), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its PII spans, and all spans changed by sanitisation."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    doc_sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    mix_plan = mixing.with_copy_counts(
        doc_sizes, mixing.plan_mixes(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    )
    n_sampled = F.col("copies") * F.col("size")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        "source",
        "copies",
    )


def earlier_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in 50-byte substrings seen in an earlier document, and a digest of the rest."""
    cleaned = remove_earlier_strings(read_table(spark, data_dir, "documents"), width=50)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_report(read_table(spark, data_dir, "documents")).select(
        "doc_id", *metrics, "base_failed", "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed sequence of 1,024 tokens."""
    chunks = tokenise(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
