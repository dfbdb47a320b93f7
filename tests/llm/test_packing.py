"""Tests that packing preserves token IDs and produces a near-minimal number of gapless sequences."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tripmesh.llm.packing import assemble_sequences, pack_pieces
from tripmesh.llm.queries import packed_pieces
from tripmesh.llm.tokens import WordEncoder, tokenise, get_tokenizer_path
from tripmesh.sources.literals import create_local_df

WHITE_SPACE = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
FRAGMENTS = WHITE_SPACE + 5 * [
    " ",
    " ",
    " ",
    "\n",
    "'s",
    "'",
    "the",
    "É",
    "à",
    "😀",
    "42",
    "<",
    "<|endoftext|>",
]


def load(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.fspath(get_tokenizer_path(name)))


def encode_token_bytes(tokenizer, text, *extra_ids):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *extra_ids], "<u4"
    ).tobytes()


def count_gapless_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_matches_tokenizer(name):
    rng, tokenizer = random.Random(1), load(name)
    for texts in (
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(8000)],
        [""],
        [" "],
    ):
        ids, offsets = WordEncoder(tokenizer).encode(pa.array(texts, pa.binary()))
        assert [text_ids.tobytes() for text_ids in np.split(ids, offsets[1:-1])] == [
            encode_token_bytes(tokenizer, text) for text in texts
        ]


def test_edge_case_documents_round_trip_through_packing(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (20, " a" * 63),
        (21, " a" * 64),
        (22, " a" * 127),
    ]
    tokenizer = load()
    expected = []
    for doc_id, text in documents:
        ids = encode_token_bytes(tokenizer, text, 2)
        expected += [
            (doc_id, ids[max(end - 256, 0) : end]) for end in range(len(ids), 0, -256)
        ]
    pieces_df = tokenise(
        with_conflicting_columns(make_documents_df(spark, documents)),
        get_tokenizer_path(),
        end_id=2,
        max_length=64,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), capacity=64)
    sequences = collect_tuples(assemble_sequences(packed_df))
    actual = [
        (doc_id, ids[4 * (end - length) : 4 * end])
        for _, ids, doc_ids, lengths in sequences
        for doc_id, length, end in zip(doc_ids, lengths, accumulate(lengths))
    ]
    assert (Counter(actual), count_gapless_sequences(packed_df, 64)) == (
        Counter(expected),
        len(sequences),
    )
    assert_conflicting_columns_preserved(packed_df)


@pytest.mark.parametrize(
    "length", ["if(id % 3 = 0, 17, 1 + pmod(hash(id), 64))", "10 + pmod(hash(id), 22)"]
)
def test_grouped_packing_is_close_to_global_best_fit(spark, length):
    pieces_df = spark.range(30_000).selectExpr(f"{length} AS length")
    best_fit_count = brute_force.best_fit_decreasing(
        [length for (length,) in collect_tuples(pieces_df)], 64
    )
    assert (
        count_gapless_sequences(
            pack_pieces(pieces_df, capacity=64, group_size=4000), 64
        )
        < 1.002 * best_fit_count
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        pack_pieces(
            create_local_df(spark, {"length": "bigint"}, [(length,)]), capacity=64
        )


def test_empty_input(spark):
    assert (
        collect_tuples(
            assemble_sequences(
                pack_pieces(
                    tokenise(
                        make_documents_df(spark, []), get_tokenizer_path(), end_id=2
                    )
                )
            )
        )
        == []
    )


def test_query_on_sample_corpus(spark, medium_data):
    packed_df = packed_pieces(spark, medium_data)
    tokenizer = load()
    expected = []
    for doc_id, text in load_sample_documents(spark, medium_data):
        ids = encode_token_bytes(tokenizer, text, 2)
        for piece, end in enumerate(reversed(range(len(ids) // 4, 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, crc32(ids[4 * start : 4 * end]))
            )
    assert (
        collect_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_gapless_sequences(packed_df, 1024)
        < 1.02 * sum(piece[3] for piece in expected) / 1024
    )
