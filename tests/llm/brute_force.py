"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def flags_to_spans(flags: Iterable[bool]) -> list[tuple[int, int]]:
    spans, offset = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        spans += [(offset, offset + length)] * flag
        offset += length
    return spans


def remove_duplicate_byte_spans(
    texts: Mapping[int, str | None], width: int
) -> dict[int, tuple[list, bytes]]:
    """Remove byte windows seen in a lower-ID document. Return each document's removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = [False] * len(data)
        for start, window in enumerate(sliding_windows(data, width)):
            if window in seen:
                removed[start : start + width] = [True] * width
        seen.update(sliding_windows(data, width))
        results[doc_id] = flags_to_spans(removed), bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return results


def remove_repeated_windows(
    texts: Mapping[int, str | None], width: int
) -> dict[int, tuple[list, str]]:
    """Remove all copies of repeated word windows. Return each document's removed spans and remaining words."""
    words_by_doc = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    counts = Counter(
        window
        for words in words_by_doc.values()
        for window in sliding_windows(words, width)
    )
    results = {}
    for doc_id, words in words_by_doc.items():
        removed = [False] * len(words)
        for start, window in enumerate(sliding_windows(words, width)):
            if counts[window] > 1:
                removed[start : start + width] = [True] * width
        results[doc_id] = flags_to_spans(removed), " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
    return results


def word_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated = sum(
        end - start for start, end in remove_repeated_windows({0: text}, 3)[0][0]
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )


def shingle_counts(text: str | None, width: int = 5) -> Counter:
    words = tuple(split_words((text or "").lower()))
    return Counter(sliding_windows(words, width) or [words] * bool(words))


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (left.total() + right.total() - intersection)


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {doc_id: doc_id for doc_id in ids}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {doc_id: find_root(doc_id) for doc_id in parents}


def similarity_groups(
    texts: Mapping[int, str | None], features: Mapping[int, Counter], threshold: float
) -> dict[int, int]:
    def is_similar(left_id: int, right_id: int) -> bool:
        is_exact_duplicate = (texts[left_id] or "") == (texts[right_id] or "")
        return (
            is_exact_duplicate
            or jaccard(features[left_id], features[right_id]) >= threshold
        )

    return connected_components(
        texts, (pair for pair in combinations(texts, 2) if is_similar(*pair))
    )
