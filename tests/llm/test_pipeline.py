"""End-to-end tests that the packed sequences reflect every stage of the corpus pipeline."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tripmesh.llm.tokens import get_tokenizer_path
from tripmesh.llm.workspace import Workspace, materialize
from tripmesh.sources.literals import create_local_df

SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def make_corpus_df(spark, rows):
    return create_local_df(
        spark,
        SCHEMA,
        (
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ),
    )


def test_pipeline_end_to_end(spark, tmp_path):
    # The name and email are synthetic. Source "b" has twice the weight of "a" and half its words, so it is upsampled 2x.
    shared_suffix = generate_text("common to all", 10)
    texts = {
        doc_id: f"{generate_text(doc_id, 50)} {shared_suffix}" for doc_id in range(1, 6)
    }
    pii_text = f"{generate_text(0, 48)} {shared_suffix} Quillon pat@mail.example"
    rows = [(doc_id, texts[doc_id], "a") for doc_id in range(1, 5)] + [
        (5, texts[5], "b"),
        (6, pii_text, "b"),
    ]
    rows += [
        (7, replace_random_words(texts[5], 1, 1), "b"),
        (8, pii_text, "a"),
        (9, "too short", "b"),
        (10, "$$$ " * 50, "a"),
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    pieces = collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids")
    decoded = [
        (doc_id, tokenizer.decode(np.frombuffer(ids, "<u4")[:-1]))
        for doc_id, ids in pieces
    ]
    assert (
        decoded[2:]
        == [(5, texts[5])] * 2
        + [(6, f"{generate_text(0, 48)} {shared_suffix}  [EMAIL]")] * 2
    )
    assert len(set(decoded[:2]) & {row[:2] for row in rows[:4]}) == 2


def test_stages_handle_edge_cases_and_preserve_schema(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*EDGE_CASE_DOCUMENTS, (20, "(10.0.0.1)")]
    ]
    docs_df = materialize(
        with_conflicting_columns(make_corpus_df(spark, rows)).withColumn(
            "spans", F.lit(1)
        )
    )
    results = {
        name: materialize(stage(spark, docs_df, ""))
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("packing").count() > len(rows)
    assert all(
        df.dtypes == docs_df.dtypes and not df.isEmpty() for df in results.values()
    )
    assert collect_tuples(
        results["personal_data"].where("doc_id = 20"), "text", "n_chars"
    ) == [("([IP])", 6)]


def test_cli_handles_empty_corpus(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert (sequences_df.columns, sequences_df.count()) == (
        ["sequence_id", "ids", "doc_ids", "lengths"],
        0,
    )


def test_workspace_removes_only_its_own_tables_from_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Workspace() as workspace:
        stored_df = workspace.store(spark.range(3))
        result_df = materialize(
            workspace.replace(stored_df, stored_df.union(stored_df))
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert (len(set(checkpoint_dir.iterdir()) ^ paths_before), result_df.count()) == (
        1,
        6,
    )
