"""Brute-force reference implementations of the corpus operators, over a dict of texts keyed by ID."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset[tuple]:
    tokens = words(_ascii_lower(text))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def links(texts: Texts, width: int, threshold: str) -> dict[tuple[int, int], Fraction]:
    sets = {
        doc_id: shingle_set
        for doc_id, text in sorted(texts.items())
        if (shingle_set := shingles(text, width))
    }
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    similarities = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if jaccard >= Fraction(threshold)
    }


def near_duplicate_clusters(texts: Texts, width: int, threshold: str) -> list[tuple]:
    components = {doc_id: doc_id for doc_id in texts}
    for pair in links(texts, width, threshold):
        low, high = sorted(components[doc_id] for doc_id in pair)
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return sorted(
        (doc_id, len(shingles(text, width)), components[doc_id])
        for doc_id, text in texts.items()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def without_repeated_lines(texts: Texts, bound: int) -> dict[int, str]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        kept_lines = []
        for line in (text or "").split("\n"):
            if not words(line) or all(
                edit_distance(line, seen_line) > bound for seen_line in seen
            ):
                kept_lines.append(line)
            if words(line):
                seen.add(line)
        result[doc_id] = "\n".join(kept_lines)
    return result


def without_repeated_passages(texts: Texts, min_length: int) -> list[tuple]:
    """Return each document's ID, byte length, number of removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    counts = Counter(
        text[i : i + min_length]
        for text in encoded.values()
        for i in range(len(text) - min_length + 1)
    )
    result = []
    for doc_id, text in encoded.items():
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
                remaining,
            )
        )
    return result


def _passes_luhn(digits: list[int]) -> bool:
    values = [
        sum(map(int, str(2 * digit))) if i % 2 else digit
        for i, digit in enumerate(reversed(digits))
    ]
    return sum(values) % 10 == 0


def find_plain_pii(text: str | None) -> list[tuple[str, int, int]]:
    def digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(digits(value)) <= 19
            and _passes_luhn(digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def surface_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", _ascii_lower(text))


def spelling_groups(counts: dict[str, int], min_ratio: int) -> list[tuple]:
    """Return each word with its preferred form, root, count, number of neighbours and preferred form's count."""
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if (
            abs(len(left) - len(right)) < 2
            and len(set(left) ^ set(right)) < 3
            and edit_distance(left, right) == 1
        ):
            neighbours[left].append(right)
            neighbours[right].append(left)
    best = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbours.items()
        if variants
    }
    forms = {
        word: form
        for word, form in best.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def top_k_documents(texts: Texts, queries: Texts, k: int) -> list[tuple]:
    """Return (item ID, rank, document ID, BM25 score) for the top ``k`` documents of each query."""
    docs = {
        doc_id: tf for doc_id, text in texts.items() if (tf := Counter(terms(text)))
    }
    doc_freq = Counter(term for tf in docs.values() for term in tf)
    total_terms = sum(tf.total() for tf in docs.values())

    def score(query: list[str], tf: Counter) -> int:
        length_norm = 12 * (75 + 25 * tf.total() * len(docs) // total_terms)
        idfs = (
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            for term in query
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for idf, term in zip(idfs, query)
        )

    result = []
    for item_id, text in sorted(queries.items()):
        top_k = sorted(
            (-score(terms(text), tf), doc_id) for doc_id, tf in docs.items()
        )[:k]
        result += [
            (item_id, rank, doc_id, -negated)
            for rank, (negated, doc_id) in enumerate(top_k, 1)
            if negated
        ]
    return result


def contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple[int, set[int], list[str]]:
    """Return the word count, the word positions covered by a benchmark n-gram and the matching item IDs."""
    doc_terms = terms(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_terms = terms(item_text)
        size = min(width, len(item_terms))
        ngrams = {
            tuple(item_terms[i : i + size])
            for i in range(len(item_terms) - size + 1)
            if size
        }
        for i in range(len(doc_terms) - size + 1):
            if tuple(doc_terms[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(doc_terms), matched_positions, sorted(map(str, item_ids - {None}))
