"""Redact personal data (PII) along with the nearby terms that could re-identify it.

Every value that the detectors find is a protected entity. Naming an entity e discloses its information content,
-log p(e). A term t discloses their pointwise mutual information, log p(e | t) - log p(e). The ratio of the two is 0
for a term that is independent of the entity and 1 for a term that never occurs without it. All probabilities are
relative document frequencies in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.llm.documents import (
    DOC_KEY,
    join_findings,
    with_derived_columns,
    key_columns,
    unique_column_name,
    text_or_empty,
)
from tripmesh.llm.expressions import bind_once
from tripmesh.llm.personal_data import (
    DETECTORS,
    find_personal_data,
    to_finding,
    find_matches,
    replace_spans,
)
from tripmesh.llm.workspace import Workspace, materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds, as fractions of an entity's information, for replacing a term by its class or removing it.

    A term co-occurs with an entity if it is within ``reach`` terms of it. A rare name next to an address can identify
    it even in a single text. Raise ``min_texts`` to require co-occurrence in several distinct texts.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    reach: int = 10
    min_texts: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.generalise_from <= self.remove_from
            or min(self.reach, self.min_texts) < 1
        ):
            raise ValueError(
                "thresholds must be positive and ascending, reach and min_texts at least 1"
            )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans_column: str = "spans",
) -> DataFrame:
    """Return every row with ``text`` sanitised, along with the spans of the original text that were changed.

    A finding becomes ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. In a document where a term occurs with an entity
    that it discloses, all its occurrences become ``[NAME]``, ``[NUMBER]`` or ``[WORD]``, or are removed. A span has the
    detector's ``kind``, or ``generalised`` or ``removed``, and a ``start`` and exclusive ``end`` in code points.

    Documents without findings, including null and empty texts, are unchanged, have no spans and are not shuffled.
    Long texts are processed in full. Spans are sorted by start, then by detector order. Duplicate rows get identical
    results and count as separate documents but one distinct text. Ids may be null or duplicated. Empty input returns
    no rows.
    """
    has_findings = F.size(find_personal_data(text_or_empty())) > 0
    pii_docs = docs.where(has_findings)
    with Workspace() as workspace:
        mentions = workspace.store(_extract_mentions(pii_docs, policy.reach))
        pairs = mentions.select(
            *DOC_KEY, "copies", "entity", F.explode("terms").alias("term")
        )
        risky_pairs = workspace.store(
            _find_risky_pairs(docs, mentions, pairs, policy, workspace)
        )
        scored = (
            pairs.join(risky_pairs, ["entity", "term"])
            .groupBy(*DOC_KEY, "term")
            .agg(F.max("disclosure").alias("most"))
        )
        action = F.when(F.col("most") >= policy.remove_from, REMOVED).otherwise(
            GENERALISED
        )
        term_actions = F.map_from_entries(F.collect_list(F.struct("term", action)))
        terms = materialize(scored.groupBy(*DOC_KEY).agg(term_actions.alias("terms")))
    temp_column = unique_column_name(docs, "terms")
    joined = join_findings(
        pii_docs, terms, lambda findings: {temp_column: findings["terms"]}
    )
    sanitised = with_derived_columns(
        joined,
        _all_spans(F.col(temp_column)),
        lambda spans: _sanitised_columns(spans, spans_column),
    ).drop(temp_column)
    return (
        docs.where(~has_findings)
        .withColumn(spans_column, F.array().cast(_SPANS_TYPE))
        .union(sanitised)
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _terms_outside_findings(findings: Column) -> Column:
    """Return the terms that are not part of any finding, with their positions."""
    return find_matches(
        replace_spans(
            F.col("text"), findings, lambda span, length: F.repeat(F.lit(" "), length)
        ),
        _TERM_PATTERN,
    )


def _extract_mentions(pii_docs: DataFrame, radius: int) -> DataFrame:
    """Return one row per distinct document and ``entity``, with its context ``terms`` and the document's ``copies``."""

    def merge_with_terms(findings: Column) -> Column:
        null_kind = F.lit(None).cast("string")
        terms = F.transform(
            _terms_outside_findings(findings),
            lambda term: to_finding(term, len(DETECTORS), null_kind),
        )
        return F.sort_array(F.concat(findings, terms))

    def build_mentions(spans: Column) -> Column:
        def to_mention(span: Column, index: Column) -> Column:
            start = F.greatest(index - radius, F.lit(0))
            context = F.filter(
                F.slice(spans, start + 1, index + radius + 1 - start),
                lambda other: other["kind"].isNull(),
            )
            terms = F.array_distinct(
                F.transform(context, lambda term: F.lower(term["value"]))
            )
            return F.when(
                span["kind"].isNotNull(),
                F.struct(_entity_hash(span).alias("entity"), terms.alias("terms")),
            )

        return F.array_compact(F.transform(spans, to_mention))

    distinct_docs = pii_docs.groupBy(*key_columns()).agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    mentions = bind_once(
        bind_once(find_personal_data(F.col("text")), merge_with_terms), build_mentions
    )
    exploded = distinct_docs.select(*DOC_KEY, "copies", F.inline_outer(mentions))
    context_terms = F.array_distinct(F.flatten(F.collect_list("terms")))
    return exploded.groupBy(*DOC_KEY, "copies", "entity").agg(
        context_terms.alias("terms")
    )


def _entity_hash(finding: Column) -> Column:
    """Hash the finding's kind and normalised value, so that scratch tables never store a raw detected value."""
    is_number = finding["kind"].isin("card", "phone")
    normalised = F.when(
        is_number, F.regexp_replace(finding["value"], "[^0-9]", "")
    ).otherwise(F.lower(finding["value"]))
    return F.xxhash64(finding["kind"], normalised)


def _find_risky_pairs(
    docs: DataFrame,
    mentions: DataFrame,
    pairs: DataFrame,
    policy: DisclosurePolicy,
    workspace: Workspace,
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs whose ``disclosure`` is at least ``policy.generalise_from``."""
    count_exprs = F.sum("copies").alias("n_both"), F.count_distinct("text_hash").alias(
        "n_texts"
    )
    pair_counts = workspace.store(
        pairs.groupBy("entity", "term")
        .agg(*count_exprs)
        .where(F.col("n_texts") >= policy.min_texts)
    )
    entity_counts = workspace.store(
        mentions.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    )
    occurrences = docs.select(
        F.explode_outer(F.array_distinct(_extract_terms(text_or_empty()))).alias("term")
    )
    # Materialise before joining so that adaptive query execution can split partitions skewed by very frequent terms.
    term_counts = workspace.store(
        occurrences.groupBy("term").agg(F.count("*").alias("n_term"))
    )
    prior = F.col("n_entity") / docs.count()
    # A term directly adjacent to a finding, as in "host10.0.0.1", is counted with the entity but not in the raw text.
    posterior = F.col("n_both") / F.greatest("n_term", "n_both")
    disclosure = F.try_divide(F.log2(posterior) - F.log2(prior), -F.log2(prior))
    scored = (
        pair_counts.join(term_counts, "term", "left")
        .join(entity_counts, "entity")
        .withColumn("disclosure", disclosure)
    )
    return scored.where(F.col("disclosure") >= policy.generalise_from).select(
        "entity", "term", "disclosure"
    )


def _all_spans(term_actions: Column) -> Column:
    """Return the spans of a document's findings and risky terms. ``term_actions`` maps terms to redaction actions."""

    def add_risky_terms(findings: Column) -> Column:
        def label_term(term: Column) -> Column:
            return to_finding(
                term,
                len(DETECTORS),
                F.try_element_at(term_actions, F.lower(term["value"])),
            )

        risky_spans = F.filter(
            F.transform(_terms_outside_findings(findings), label_term),
            lambda span: span["kind"].isNotNull(),
        )
        return F.when(term_actions.isNull(), findings).otherwise(
            F.sort_array(F.concat(findings, risky_spans))
        )

    return bind_once(find_personal_data(F.col("text")), add_risky_terms)


def _sanitised_columns(spans: Column, spans_column: str) -> dict[str, Column]:
    def get_placeholder(span: Column, length: Column) -> Column:
        term, kind = span["value"], span["kind"]
        is_name = term.rlike(r"^\p{Lu}")
        is_number = term.rlike(r"^\p{N}")
        term_label = (
            F.when(is_name, "[NAME]").when(is_number, "[NUMBER]").otherwise("[WORD]")
        )
        kind_label = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
        return (
            F.when(kind == REMOVED, "")
            .when(kind == GENERALISED, term_label)
            .otherwise(kind_label)
        )

    output_spans = F.transform(
        spans, lambda span: F.struct(span["kind"], span["start"], span["end"])
    ).cast(_SPANS_TYPE)
    return {
        "text": replace_spans(F.col("text"), spans, get_placeholder),
        spans_column: output_spans,
    }
