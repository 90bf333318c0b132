"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby

import xxhash


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_covered_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None, shingle_words: int = 4) -> int:
    tokens = [word.lower() for word in tokenize(text)]
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def remove_duplicate_windows(documents: list[tuple], window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(documents):
        tokens, removed_positions = tokenize(text), set()
        for start in range(len(tokens) - window_size + 1):
            if (ngram := tuple(tokens[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated = b" ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )
        result.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                find_covered_spans(removed_positions),
                deduplicated.decode(),
            )
        )
    return result


def remove_repeated_substrings(documents: list[tuple], length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        data[offset : offset + length]
        for _, data in encoded
        for offset in range(len(data) - length + 1)
    )
    result = []
    for doc_id, data in encoded:
        removed_offsets = set()
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                removed_offsets.update(range(offset, offset + length))
        deduplicated = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        result.append(
            (
                doc_id,
                len(data),
                len(removed_offsets),
                find_covered_spans(removed_offsets),
                deduplicated,
            )
        )
    return result


def compute_contamination(
    documents: list[tuple], benchmark: list[tuple], window_size: int
) -> list[tuple]:
    def normalize_and_tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        item_tokens = normalize_and_tokenize(text)
        for start in range(max(len(item_tokens) - window_size + 1, bool(item_tokens))):
            item_ids_by_ngram.setdefault(
                item_tokens[start : start + window_size], set()
            ).add(str(item_id))
    result = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        doc_tokens = normalize_and_tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    doc_tokens[start : start + length]
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        result.append(
            (doc_id, len(doc_tokens), len(matched_positions), sorted(matched_item_ids))
        )
    return result


def find_base_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (secret_type, *match.span(0 if whole_matches else group))
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])
