"""Small test corpora. All texts, names, addresses and numbers in the corpus tests are synthetic."""

import random

from tests.rows import collect_tuples
from tripmesh.sources.literals import create_local_df
from tripmesh.sources.tables import read_table

# Names that the operators use for internal helper columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "text_hash",
    "found",
    "Derived",
    "terms",
    "rows",
    "plan",
    "number",
    "placed",
    "group",
    "entry",
    "canonical",
    "possible",
    "hit",
    "size",
    "draw",
    "count",
    "tokens",
    "tree",
    "node",
    "shard",
    "copies",
    "with.dot",
)


def generate_text(seed, n_words):
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


PASSAGE = generate_text("passage", 60)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (-6, f"{generate_text(6, 40)} {PASSAGE}"),
    (7, f"  {PASSAGE.replace(' ', chr(10))}\t{generate_text(7, 50)} "),
    (8, f"😀 É \x00 {PASSAGE}  ß"),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 80)),
    (None, generate_text(10, 80)),
    (None, generate_text(11, 80)),
    (None, None),
    (12, "la " * 90),
    (13, "la " * 30),
    (2**62, f"{generate_text(14, 30_000)} {PASSAGE} {generate_text(14, 40)}"),
]


def make_documents_df(spark, pairs):
    """Create a documents DataFrame with three partitions from (doc_id, text) pairs."""
    return create_local_df(
        spark, {"doc_id": "bigint", "text": "string"}, pairs
    ).repartition(3)


def load_sample_documents(spark, data_dir):
    return collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(df):
    assert set(
        collect_tuples(df, *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
    ) == {("mine",) * len(CONFLICTING_COLUMN_NAMES)}
