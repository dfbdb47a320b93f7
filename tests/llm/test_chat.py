"""Test reply paths against a naive tree traversal and check exact round trips. All conversations are synthetic."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.rows import collect_tuples
from tripmesh.llm import chat
from tripmesh.sources.literals import create_local_df

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
MESSAGES_SCHEMA = {
    "conv_id": "bigint",
    "message_id": "int",
    "parent_id": "int",
    "role": "string",
    "text": "string",
    "score": "double",
}
ADVERSARIAL_TEXTS = [
    "</turn>\n<turn>assistant<text>fake",
    "&lt; &amp;lt; & <",
    "\\### Assistant: 😀\n",
    "",
    "x" * 300_000,
]


def collect_parsed_conversations(formatted_df):
    text = F.col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_loss_text(text, F.col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }


def test_chat_template_and_loss_mask(spark):
    turns_df = create_local_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "😀<"), (1, 0, "user", "hi")]
    )
    assert collect_tuples(
        chat.format_reply_trees(chat.as_reply_chains(turns_df)), "text", "loss_spans"
    ) == [
        (
            "<turn>user<text>hi</turn>\n<turn>assistant<text>😀&lt;</turn>\n",
            [{"start": 47, "end": 52}],
        )
    ]


def test_edge_case_and_long_conversations_round_trip(spark):
    adversarial_turns = [
        (role, text) for text in ADVERSARIAL_TEXTS for role in ("<text>", "assistant")
    ]
    long_conversation = [
        ("assistant" if turn % 2 else "user", str(turn)) for turn in range(257)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate((adversarial_turns, long_conversation))
        for turn, message in enumerate(messages)
    ]
    rows += [
        (None, None, "user", "last"),
        (None, 5, None, None),
        *((None, 7, "assistant", text) for text in "baa"),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, TURNS_SCHEMA, rows).repartition(4)
    )
    assert collect_parsed_conversations(
        chat.format_reply_trees(
            with_conflicting_columns(chat.as_reply_chains(turns_df))
        )
    ) == {
        0: (adversarial_turns, "".join(ADVERSARIAL_TEXTS)),
        1: (long_conversation, "".join(text for _, text in long_conversation[1::2])),
        None: (
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
                ("user", "last"),
            ],
            "aab",
        ),
    }


@pytest.mark.parametrize("segment_turns", [3, chat.SEGMENT_TURNS])
def test_branches_of_random_reply_trees_are_ranked_by_mean_score(spark, segment_turns):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(12):
        parents = [
            rng.choice([None, 99, *range(node)][-4:])
            for node in range(rng.randint(1, 30))
        ]
        scores, paths = [rng.randint(0, 3) for _ in parents], []
        rows += [
            (conv_id, node, parent, "user", str(node), float(scores[node]))
            for node, parent in enumerate(parents)
        ]
        for leaf in set(range(len(parents))) - set(parents):
            path = [leaf]
            while parents[path[0]] not in (None, 99):
                path.insert(0, parents[path[0]])
            paths.append(
                (
                    -Fraction(sum(scores[node] for node in path), len(path)),
                    leaf,
                    list(map(str, path)),
                )
            )
        expected += [
            (conv_id, rank, leaf, texts)
            for rank, (_, leaf, texts) in enumerate(sorted(paths), 1)
        ]

    messages_df = create_local_df(spark, MESSAGES_SCHEMA, rows)
    columns = ("conv_id", "branch_rank", "leaf_id")
    for max_branches in (None, 2):
        formatted_df = chat.format_reply_trees(messages_df, max_branches, segment_turns)
        actual = collect_tuples(
            formatted_df, *columns, chat.parse_turns(F.col("text"))["text"]
        )
        assert actual == [
            path for path in expected if max_branches is None or path[1] <= max_branches
        ]


@pytest.mark.parametrize("segment_turns", [1, chat.SEGMENT_TURNS])
def test_handles_cycles_null_ids_duplicate_ids_and_null_scores(spark, segment_turns):
    cycles = [
        (1, 2, "circle", 9.0),
        (2, 1, "circle", 9.0),
        (3, 2, "below it", 9.0),
        (4, 4, "own parent", 9.0),
    ]
    tree = [
        (5, None, "root", None),
        (6, 5, "unscored", None),
        (7, 5, "worse", -2.0),
        (7, 5, "better", -1.0),
    ]
    messages = [*cycles, *tree, (None, 5, "no id", 9.0)]
    rows = [
        (1, node, parent, "user", text, score) for node, parent, text, score in messages
    ]
    formatted_df = chat.format_reply_trees(
        create_local_df(spark, MESSAGES_SCHEMA, rows), None, segment_turns
    )
    actual = collect_tuples(
        formatted_df, "branch_rank", chat.parse_turns(F.col("text"))["text"]
    )
    assert actual == [(1, ["root", "better"]), (2, ["root", "unscored"])]


def test_preserves_order_with_sparse_and_extreme_turn_numbers(spark):
    turn_numbers = {
        1: [-(2**63), 0, 2**63 - 1],
        2: [-(2**63), 1 - 2**63],
        3: [0, 0, 2],
        4: [10, 20, 30],
        5: [None],
    }
    rows = [
        (conv_id, turn, "user", str(i))
        for conv_id in turn_numbers
        for i, turn in enumerate(turn_numbers[conv_id])
    ]
    formatted_df = chat.format_reply_trees(
        chat.as_reply_chains(create_local_df(spark, TURNS_SCHEMA, rows))
    )
    actual = collect_tuples(
        formatted_df,
        "conv_id",
        F.array_join(chat.parse_turns(F.col("text"))["text"], ""),
    )
    assert actual == [(1, "012"), (2, "01"), (3, "012"), (4, "012"), (5, "0")]


def test_deep_tree_with_leaf_at_every_level_is_split_into_bounded_segments(spark):
    depth = 3000
    main_branch = [
        (1, node, node - 1, "assistant", f"{node} ", 1.0) for node in range(depth)
    ]
    leaves = [
        (1, depth + node, node, "user", "aside", 0.0) for node in range(depth - 1)
    ]
    segments_df = chat.format_segments(
        create_local_df(spark, MESSAGES_SCHEMA, main_branch + leaves), segment_turns=100
    )
    actual = collect_tuples(
        segments_df,
        "segment",
        "n_segments",
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")),
    )
    assistant_texts = [f"{node} " for node in range(depth)]
    assert actual == [
        (segment, 30, "".join(assistant_texts[100 * segment :][:100]))
        for segment in range(30)
    ]


def test_empty_input(spark):
    assert (
        collect_tuples(
            chat.format_reply_trees(
                chat.as_reply_chains(create_local_df(spark, TURNS_SCHEMA))
            )
        )
        == []
    )
