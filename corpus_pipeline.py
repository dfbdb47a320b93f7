"""Build packed training sequences from raw documents: filter, deduplicate, sanitise, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. See the underlying operators for how null, empty and duplicate rows are handled.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmesh.llm import mixing
from tripmesh.llm.documents import unique_column_name
from tripmesh.llm.near_dedup import drop_near_duplicates
from tripmesh.llm.packing import assemble_sequences, pack_pieces
from tripmesh.llm.quality import apply_quality_filter
from tripmesh.llm.queries import END_OF_DOCUMENT, SEQUENCE_LENGTH
from tripmesh.llm.sanitise import sanitise
from tripmesh.llm.tokens import tokenise, get_tokenizer_path
from tripmesh.llm.workspace import Workspace, materialize
from tripmesh.session import build_session
from tripmesh.sources.parquet import publishing, write_parquet
from tripmesh.sources.paths import StoragePath
from tripmesh.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return apply_quality_filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it, and update ``n_chars`` where the text changed."""
    spans_column = unique_column_name(docs, "spans")
    n_chars = F.when(F.size(spans_column) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        sanitise(docs, spans_column=spans_column)
        .withColumn("n_chars", n_chars)
        .drop(spans_column)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights 1, 2 and 3, with up to three copies per document. Copies keep their id."""
    measured_df = mixing.measure_documents(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mixes(measured_df, mixing.assign_cyclic_weights(measured_df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    return pack_pieces(
        tokenise(docs, get_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for stage_index, (_, stage) in enumerate(upstream_stages):
            output_df = stage(spark, docs, sf_dir)
            docs = (
                workspace.replace(docs, output_df)
                if stage_index
                else workspace.store(output_df)
            )
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write, which must not exist")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with publishing(StoragePath(spark, args.output), overwrite=False) as staging_path:
        write_parquet(assemble_sequences(run(spark, args.data_dir)), staging_path)


if __name__ == "__main__":
    main()
