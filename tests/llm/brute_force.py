"""Brute-force reference implementations of the corpus operators. Documents are (doc_id, text) pairs."""

import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def covered_positions(starts, length):
    return {start + offset for start in starts for offset in range(length)}


def without_repeated_windows(docs, length):
    """Remove repeated word n-grams and yield (doc_id, original word count, remaining words) for each row."""
    counts = Counter(
        window for _, text in docs for window in windows(words(text), length)
    )
    for doc_id, text in docs:
        tokens = words(text)
        removed = covered_positions(
            (
                i
                for i, window in enumerate(windows(tokens, length))
                if counts[window] > 1
            ),
            length,
        )
        yield doc_id, len(tokens), tuple(
            word for i, word in enumerate(tokens) if i not in removed
        )


def without_earlier_strings(docs, width):
    """Remove substrings seen under a lower id. Yield (doc_id, byte count, removed span count, remaining bytes)."""
    rows = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen = {}
    for _, sort_key, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            first_seen.setdefault(data[start : start + width], sort_key)
    for doc_id, sort_key, data in rows:
        removed = covered_positions(
            (
                i
                for i in range(len(data) - width + 1)
                if first_seen[data[i : i + width]] < sort_key
            ),
            width,
        )
        remaining = bytes(byte for i, byte in enumerate(data) if i not in removed)
        yield doc_id, len(data), sum(i - 1 not in removed for i in removed), remaining


def shingles(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def connected_components(n_nodes, edges):
    """Label each node with the smallest node id in its connected component."""
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def near_duplicate_groups(docs):
    """Yield (doc_id, shingle count, canonical id, is canonical) per row. A group's smallest id is canonical."""
    shingle_sets = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    edges = []
    for row, doc_shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        )
        edges += [
            (row, other)
            for other, n in overlaps.items()
            if 100 * n >= 75 * (len(doc_shingles) + len(shingle_sets[other]) - n)
        ]
        for shingle in doc_shingles:
            inverted_index[shingle].append(row)
    groups = connected_components(len(docs), edges)
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(docs, groups):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    for (doc_id, _), doc_shingles, group in zip(docs, shingle_sets, groups):
        canonical_id = min(ids_by_group[group], default=None)
        yield doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id


def quality_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams; flag base rule failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    n_repeated = len(
        covered_positions(
            (i for i, window in enumerate(windows(tokens, 8)) if counts[window] > 1), 8
        )
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def personal_data(text):
    """Return (PII type, start, end) for each valid match, sorted by start offset."""
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def capped_targets(sizes, weights, budget, max_copies=3):
    """Allocate the budget across sources by weight, redistributing the excess until no source exceeds its cap."""
    capped = set()
    while True:
        remaining_budget = budget - sum(max_copies * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                max_copies * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        over_cap = {
            source for source in sizes if targets[source] > max_copies * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by best-fit decreasing bin packing."""
    gap_counts = Counter()
    for length in sorted(lengths, reverse=True):
        gap = min(
            (gap for gap, n_bins in gap_counts.items() if n_bins and gap >= length),
            default=capacity,
        )
        gap_counts[gap] -= gap < capacity
        gap_counts[gap - length] += 1
    return gap_counts.total()
