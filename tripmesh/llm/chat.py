"""Convert reply trees into training conversations, with one formatted text and loss mask per selected branch.

Each turn is formatted as ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. ``&`` and ``<`` are XML-escaped in
roles and texts, so content cannot be mistaken for a delimiter and every conversation round-trips exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.llm.documents import with_derived_columns
from tripmesh.llm.expressions import prefix_scan, with_substrings
from tripmesh.llm.reply_paths import MESSAGE_KEY, PATH, select_best_paths
from tripmesh.llm.workspace import Workspace, materialize
from tripmesh.operators.ordering import number_rows

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 64

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_BRANCH_COLUMNS = ["conv_id", "leaf_id", "branch_rank", "score"]


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, integer ``turn``, ``role`` and ``text`` into messages for ``format_reply_trees``.

    Each row, including duplicates, replies to the previous one. Null turns sort last, and ties are broken by role and
    text. Consecutive turn numbers are reused as message IDs, so only conversations with gaps, ties or null turns need
    a distributed sort.
    """
    turn, n_rows = F.col("turn"), F.count("*")
    df = turns.select(_conversation_key(), turn.cast("long"), *_content_columns())
    is_consecutive = (F.count_distinct(turn) == n_rows) & (
        F.try_subtract(F.max(turn), F.min(turn)) == n_rows - 1
    )
    irregular = materialize(
        df.groupBy("tree")
        .agg(is_consecutive.eqNullSafe(True).alias("fine"))
        .where("NOT fine")
    )
    numbered = df.join(irregular, "tree", "anti")
    if not irregular.isEmpty():
        renumbered, _ = number_rows(
            df.join(irregular, "tree", "semi"),
            ["tree", turn.asc_nulls_last(), "role", "text"],
        )
        numbered = numbered.union(renumbered.select("tree", "row_no", "role", "text"))
    link_columns = {
        "message_id": turn,
        "parent_id": F.try_subtract(turn, F.lit(1)),
        "score": F.lit(0.0),
    }
    return numbered.withColumns(link_columns).select(
        "tree.conv_id", *link_columns, "role", "text"
    )


def format_reply_trees(
    messages: DataFrame, top_k: int | None = 1, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Format the ``top_k`` root-to-leaf paths of each conversation (all paths if None), one text per path.

    ``messages`` has ``conv_id``, ``message_id`` (scoped to the conversation), ``parent_id``, ``role``, ``text`` and
    ``score``. Paths are ranked by mean score, with unscored paths last and ties broken by the smaller leaf ID.
    The result has ``conv_id``, ``leaf_id``, ``branch_rank``, ``score``, ``text`` and ``loss_spans``. Each span holds
    the ``start`` and exclusive ``end`` of an assistant message, as code point offsets into ``text``.

    Null roles and texts are treated as empty strings, and null is a valid ``conv_id``. A message with a null or missing
    parent is a root. Messages with no ID or with a cycle in their ancestry are excluded. Rows that share an ID are
    deduplicated, keeping the highest score. Other columns are ignored, and empty input produces no rows. Texts and
    paths are never truncated, so use ``format_segments`` if a path may be too long for one row.
    """
    segments = format_segments(messages, top_k, segment_turns)
    is_single_segment = F.col("n_segments") == 1
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "text", "loss_spans"))
    )
    grouped = (
        segments.where(~is_single_segment)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(sorted_segments.alias("parts"))
    )
    concatenated = grouped.withColumns(_concat_parts(F.col("parts"))).drop("parts")
    return (
        segments.where(is_single_segment)
        .select(*concatenated.columns)
        .union(concatenated)
    )


def format_segments(
    messages: DataFrame, top_k: int | None = 1, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Format paths of any length like ``format_reply_trees``, split into rows of at most ``segment_turns`` turns.

    ``segment`` ranges from 0 to ``n_segments - 1``, and ``loss_spans`` are relative to the segment's text.
    If a tree fits in one segment, its texts are shuffled once, by tree. Larger trees are shuffled by message and
    then by segment, so no task has to hold an entire tree.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    link = F.struct(F.col("score").cast("double").alias("score"), "parent_id").alias(
        "link"
    )
    version = F.struct(link, *_content_columns()).alias("version")
    valid_messages = messages.where(F.col("message_id").isNotNull())
    links, versions = (
        valid_messages.select(_conversation_key(), "message_id", column)
        for column in (link, version)
    )
    with Workspace() as workspace:
        nodes = (
            links.groupBy(*MESSAGE_KEY)
            .agg(F.max("link").alias("link"))
            .select(*MESSAGE_KEY, "link.*")
        )
        steps = materialize(select_best_paths(nodes, top_k, workspace))
    large_trees = materialize(
        links.groupBy("tree").count().where(F.col("count") > segment_turns)
    )
    small_tree_segments = _build_single_segments(
        steps.join(large_trees, "tree", "anti"),
        versions.join(large_trees, "tree", "anti"),
    )
    large_tree_segments = _split_paths_into_segments(
        steps.join(large_trees, "tree", "semi"),
        versions.join(large_trees, "tree", "semi"),
        segment_turns,
    )
    formatted = with_derived_columns(
        small_tree_segments.union(large_tree_segments),
        F.transform("turns", _format_turn),
        _concat_parts,
    )
    return formatted.select(
        "tree.conv_id",
        *_BRANCH_COLUMNS[1:],
        "segment",
        "n_segments",
        "text",
        "loss_spans",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, TURN_END), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by the loss spans, concatenated without a separator."""
    span_texts = with_substrings(
        formatted,
        lambda substr: F.zip_with(loss_spans["start"], loss_spans["end"], substr),
    )
    return unescape(F.array_join(span_texts, ""))


def escape(text: Column) -> Column:
    """Escape ``&`` and ``<`` so that content cannot be mistaken for a delimiter."""
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])), _ESCAPES, text
    )


def unescape(text: Column) -> Column:
    """Restore the characters replaced by ``escape``."""
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[1]), F.lit(pair[0])),
        reversed(_ESCAPES),
        text,
    )


def _content_columns() -> list[Column]:
    return [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to get a null-safe join key, since joins treat null struct fields as equal."""
    return F.struct("conv_id").alias("tree")


def _build_single_segments(steps: DataFrame, versions: DataFrame) -> DataFrame:
    """Build one segment per path of a small tree, looking up its ``turns`` in the tree's collected rows."""

    def get_best_version(step: Column) -> Column:
        return F.array_max(
            F.filter("rows", lambda row: row["message_id"] == step["message_id"])[
                "version"
            ]
        )

    trees = versions.groupBy("tree").agg(
        F.collect_list(F.struct("message_id", "version")).alias("rows")
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("position", "message_id")))
    paths = steps.repartition("tree").groupBy(*PATH).agg(sorted_steps.alias("steps"))
    segment_columns = F.lit(0).alias("segment"), F.lit(1).alias("n_segments")
    return paths.join(trees, "tree").select(
        *PATH, *segment_columns, F.transform("steps", get_best_version).alias("turns")
    )


def _split_paths_into_segments(
    steps: DataFrame, versions: DataFrame, segment_turns: int
) -> DataFrame:
    """Split each path into segments and collect each segment's ``turns`` in order."""
    deduped = versions.groupBy(*MESSAGE_KEY).agg(F.max("version").alias("version"))
    segment = F.floor(F.col("position") / segment_turns)
    n_segments = F.ceil(F.col("n_messages") / segment_turns)
    segments = steps.join(deduped, MESSAGE_KEY).groupBy(
        *PATH, segment.alias("segment"), n_segments.alias("n_segments")
    )
    return segments.agg(
        F.sort_array(F.collect_list(F.struct("position", "version")))["version"].alias(
            "turns"
        )
    )


def _format_turn(turn: Column) -> Column:
    """Format one turn as a struct of ``text`` and ``loss_spans``."""
    header = F.concat(F.lit(TURN_START), escape(turn["role"]), F.lit(TEXT_START))
    content = escape(turn["text"])
    content_spans = F.array(
        _span(F.length(header), F.length(header) + F.length(content))
    )
    loss_spans = F.when(turn["role"] == TRAINED_ROLE, content_spans).otherwise(
        F.array()
    )
    return F.struct(
        F.concat(header, content, F.lit(TURN_END)).alias("text"),
        loss_spans.alias("loss_spans"),
    )


def _concat_parts(parts: Column) -> dict[str, Column]:
    """Concatenate the ``text`` of consecutive parts and shift their ``loss_spans`` to match."""

    def shift_spans(part: Column, offset: Column) -> Column:
        return F.transform(
            part["loss_spans"],
            lambda span: _span(offset + span["start"], offset + span["end"]),
        )

    ends = prefix_scan(
        F.transform(parts, lambda part: F.length(part["text"])), lambda a, b: a + b
    )
    starts = F.slice(F.array_prepend(ends, 0), 1, F.size(parts))
    return {
        "text": F.array_join(parts["text"], ""),
        "loss_spans": F.flatten(F.zip_with(parts, starts, shift_spans)),
    }


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
