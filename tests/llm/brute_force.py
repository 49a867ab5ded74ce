"""Brute-force reference implementations of the text processing operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def remove_repeated_substrings(
    texts: dict[int, str | None], ngram_size: int = 13
) -> dict[int, tuple[int, int, str]]:
    """Return each document's word count, removed word count and deduplicated text."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens = words(text)
        doc_ngrams = ngrams(tokens, ngram_size)
        removed = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(doc_ngrams)
        result[doc_id] = (
            len(tokens),
            len(removed),
            " ".join(word for i, word in enumerate(tokens) if i not in removed),
        )
    return result


def shingle_set(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()


def near_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int = 75
) -> list[tuple[int, int, int, bool]]:
    """Group near-duplicates by Jaccard similarity, comparing every pair of documents that share a shingle."""
    shingles_by_doc = {
        doc_id: shingle_set(text) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * overlap >= threshold_pct * (
            len(shingles_by_doc[a]) + len(shingles_by_doc[b]) - overlap
        ):
            min_root, max_root = sorted([find(a), find(b)])
            parent[max_root] = min_root
    return [
        (doc_id, len(shingles_by_doc[doc_id]), find(doc_id), find(doc_id) == doc_id)
        for doc_id in shingles_by_doc
    ]


def find_contaminated_items(
    texts: dict[int, str | None], items: dict[int, str | None], threshold_pct: int = 75
) -> list[tuple]:
    """Detect contamination by shingle containment, comparing every document with every item."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").casefold())

    shingles_by_item = {
        item_id: set(ngrams(tokens, min(5, len(tokens))))
        for item_id, text in items.items()
        if (tokens := tokenize(text))
    }
    matches = []
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        doc_shingles = {ngram for n in range(1, 6) for ngram in ngrams(tokens, n)}
        for item_id, shingles in shingles_by_item.items():
            if 100 * (overlap := len(shingles & doc_shingles)) >= threshold_pct * len(
                shingles
            ):
                matches.append(
                    (doc_id, item_id, len(shingles), overlap, overlap / len(shingles))
                )
    return matches


def base_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams; flag base filter failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans of valid email addresses, IP addresses, card numbers and phone numbers, in that order."""

    def get_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
