"""Detect PII (e-mail addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

A chain of transducers normalizes homoglyphs, spelled-out digits and spelled-out "at" and "dot". Each records its
replacements, so a match in the normalized text can be mapped back to its offsets in the original text.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

from tillhouse.llm.corpus import read_documents, select_texts
from tillhouse.llm.steps import map_rows

# Maps Cyrillic and Greek letters, dashes and dots to the ASCII characters they resemble.
HOMOGLYPHS = {
    **dict(
        zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅ", "aeopcyxijsdhqwABEKMHOPCTXIJS", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–—−。｡·", "------...", strict=True)),
}

# Zero to nine in English, German, Spanish and French.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Common top-level domains that aren't also everyday words.
TOP_LEVEL_DOMAINS = "com org net edu gov mil info biz io co eu au br ca ch cn de es fr jp nl pl ru uk".split()

# Patterns for plain (unobfuscated) PII.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){EMAIL_PATTERN.pattern}"
)
_NUMBER_PATTERN = re.compile(r"[0-9][ ().-]*[0-9]")


class Span(NamedTuple):
    """A PII match from code point ``start`` to ``end`` (exclusive). It is ``disguised`` if no plain pattern finds it."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class Replacement(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces the matches of a pattern and records the source offsets of each replacement."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Replacement]]:
        replacements = []

        def replace(match: re.Match) -> str:
            if (new_text := self.output(match)) != match[0]:
                start = match.start() + (
                    replacements[-1].end - replacements[-1].source_end
                    if replacements
                    else 0
                )
                replacements.append(
                    Replacement(start, start + len(new_text), *match.span())
                )
            return new_text

        return self.pattern.sub(replace, text), replacements


def _source_range(position: int, replacements: list[Replacement]) -> tuple[int, int]:
    """Map the character at ``position`` in a transducer's output to its start and end offsets in the input."""
    index = bisect_right(
        replacements, position, key=lambda replacement: replacement.start
    )
    previous = replacements[index - 1] if index else Replacement(0, 0, 0, 0)
    if position < previous.end:
        return previous.source_start, previous.source_end
    position += previous.source_end - previous.end
    return position, position + 1


def _normalize_character(match: re.Match) -> str:
    """Return a character's ASCII equivalent, or an empty string if it is invisible. Accented letters are unchanged."""
    character = match[0]
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Cf":
        return ""
    normalized = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _delimited_word_pattern(word: str) -> str:
    """Build a pattern for a spelled-out symbol enclosed in brackets or underscores, such as ``[at]`` or ``_dot_``."""
    return rf" ?(?:[\[({{<] ?(?:{word}) ?[\])}}>]|_(?:{word})_) ?"


_DIGIT_NAME_PATTERN = "|".join(DIGITS_BY_NAME)
_DOMAIN_LABEL = "[a-z0-9-]+"
_SPELLED_DOT = rf"(?:{_delimited_word_pattern('dot|[.]')}| dot | \. )"
_SPELLED_DOMAIN = rf"(?:{_DOMAIN_LABEL}(?:\.|{_SPELLED_DOT}))*{_DOMAIN_LABEL}{_SPELLED_DOT}(?:{'|'.join(TOP_LEVEL_DOMAINS)})\b"
# A bare "at" is an everyday word, so it only matches before a domain with an obfuscated dot and a common TLD.
_SPELLED_AT = rf"{_delimited_word_pattern('at|@')}| ?@ | at (?={_SPELLED_DOMAIN})"

TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalize_character),
    Transducer(
        re.compile(
            rf"\b(?:({_DIGIT_NAME_PATTERN})\b(?:[ -](?=(?:{_DIGIT_NAME_PATTERN})\b))?|plus (?=[0-9]|(?:{_DIGIT_NAME_PATTERN})\b))",
            re.IGNORECASE,
        ),
        lambda match: (
            DIGITS_BY_NAME.get(match[1].lower(), match[0]) if match[1] else "+"
        ),
    ),
    Transducer(
        re.compile(
            rf"(?=[ \[({{<_@])(?<=\w)(?:({_SPELLED_AT})|{_SPELLED_DOT})(?=\w)",
            re.IGNORECASE,
        ),
        lambda match: "@" if match[1] else ".",
    ),
)


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the leftmost matches of ``EMAIL_PATTERN``, avoiding a rescan from every character of a long word."""
    end = 0
    while match := EMAIL_PATTERN.match(text, end) or _EMAIL_AT_BOUNDARY_PATTERN.search(
        text, end
    ):
        yield match
        end = match.end()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


def _find_plain_spans(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from (Span("email", *match.span()) for match in _find_emails(text))
    if _NUMBER_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _find_normalized_spans(text: str) -> Iterator[Span]:
    """Yield the PII spans found in the normalized text, with offsets mapped back to the original text."""
    replacement_history = []
    for transducer in TRANSDUCERS:
        text, replacements = transducer.apply(text)
        replacement_history.append(replacements)
    for kind, start, end, _ in (
        _find_plain_spans(text) if any(replacement_history) else ()
    ):
        # No real domain ends in a digit, but a price such as "3 @ 4.50" does.
        if kind == "email" and not text[end - 1].isalpha():
            continue
        for replacements in reversed(replacement_history):
            start = _source_range(start, replacements)[0]
            end = _source_range(end - 1, replacements)[1]
        yield Span(kind, start, end)


def find_pii_spans(text: str) -> list[Span]:
    """Return all plain and obfuscated PII spans, sorted by start offset and then by kind."""
    plain_spans = set(_find_plain_spans(text))
    obfuscated_spans = {
        span._replace(disguised=True)
        for span in _find_normalized_spans(text)
        if span not in plain_spans
    }
    return sorted(
        plain_spans | obfuscated_spans,
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _mask_text(text: str) -> str:
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's full text, each with the fields of :class:`Span`.

    Plain matches are leftmost and don't overlap within a kind; a match that fails validation is dropped without trying
    a shorter one. Null or empty text has no spans. Every input row produces an output row, including rows with
    duplicate or null ids. Empty input produces no rows, and extra columns are ignored.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    return map_rows(
        select_texts(docs),
        lambda rows: ((doc_id, find_pii_spans(text)) for doc_id, text in rows),
        schema,
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each PII span replaced by a tag such as ``<email>``.

    Overlapping spans share the first span's tag. Null text becomes an empty string, and long texts are masked in full.
    Every input row produces an output row, including rows with duplicate or null ids. Empty input produces no rows, and
    extra columns are ignored.
    """
    schema = "doc_id long, text string"
    return map_rows(
        select_texts(docs),
        lambda rows: ((doc_id, _mask_text(text)) for doc_id, text in rows),
        schema,
    )


def summarise_spans(found: DataFrame) -> DataFrame:
    """Summarise each row: counts by kind and a digest of the plain spans, all ``spans`` as text, and ``n_disguised``."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return found.select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII detected in each document in the corpus."""
    return summarise_spans(find_personal_data(read_documents(spark, sf_dir)))
