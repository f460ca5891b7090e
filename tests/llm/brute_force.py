"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for is_removed, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def deduplicate_passages(texts: dict, window_size: int) -> dict[int, tuple]:
    """Map each document ID to its word count, removed spans and remaining text."""
    tokens_by_id = {doc_id: tuple(split(text)) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        tokens[i : i + window_size]
        for tokens in tokens_by_id.values()
        for i in range(len(tokens) - window_size + 1)
    )
    results = {}
    for doc_id, tokens in tokens_by_id.items():
        mask = [False] * len(tokens)
        for i in range(len(tokens) - window_size + 1):
            if ngram_counts[tokens[i : i + window_size]] > 1:
                mask[i : i + window_size] = [True] * window_size
        results[doc_id] = (
            len(tokens),
            positions_to_spans(mask),
            " ".join(
                token for token, is_removed in zip(tokens, mask) if not is_removed
            ),
        )
    return results


def deduplicate_byte_spans(texts: dict, min_length: int) -> dict[int, tuple]:
    """Map each document ID to its byte count, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        ngrams, mask = [
            data[i : i + min_length] for i in range(len(data) - min_length + 1)
        ], [False] * len(data)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                mask[i : i + min_length] = [True] * min_length
        seen.update(ngrams)
        results[doc_id] = (
            len(data),
            positions_to_spans(mask),
            bytes(b for b, is_removed in zip(data, mask) if not is_removed),
        )
    return results


def is_similar(left: set, right: set, threshold: float) -> bool:
    overlap = len(left & right)
    return overlap > 0 and Fraction(
        overlap, len(left) + len(right) - overlap
    ) >= Fraction(str(threshold))


def deduplicate_lines(texts: dict, threshold: float) -> dict[int, tuple]:
    """Map each document ID to its line count, removed line count and remaining text."""
    seen, results = [], {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        retained_lines = []
        for line in lines:
            tokens = set(split(line))
            if not any(
                2 * len(tokens & other) > len(tokens)
                and is_similar(tokens, other, threshold)
                for other in seen
            ):
                retained_lines.append(line)
            seen.append(tokens)
        results[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return results


def connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def jaccard_components(
    texts: dict, shingle_size: int, threshold: float
) -> dict[int, tuple]:
    """Map each document ID to its shingle count, component ID and degree in the similarity graph."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = tuple(word.encode().lower() for word in split(text))
        shingles[doc_id] = {
            tokens[i : i + shingle_size]
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b], threshold)
    ]
    labels = connected_components(shingles, edges)
    degree = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], degree[doc_id])
        for doc_id in shingles
    }
