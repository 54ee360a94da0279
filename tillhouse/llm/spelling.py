"""Group spelling variants in a corpus with much more frequent words at edit distance 1.

Similar words are found by dynamic programming over a sorted list. Each word reuses the edit distance matrix rows for
the prefix it shares with the previous word. Once a prefix exceeds distance 1, all words with that prefix are pruned.

No task holds the whole vocabulary. Each candidate list contains words of two adjacent lengths, and an oversized list
is partitioned twice: by the first half of each word and by the second half. A single edit leaves one half unchanged,
so every similar pair shares at least one list (Mihov and Schulz, "Fast Approximate Search in Large Dictionaries",
2004). Lists that are still too large are split again on the remaining characters.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    regexp_extract_all,
    translate,
)

from tillhouse.llm.corpus import select_texts
from tillhouse.llm.steps import map_rows, settle, settled
from tillhouse.operators.joins import lookup

LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingConfig:
    """Vocabulary thresholds and the minimum frequency ratio (``dominance``) of a canonical form to its variant.

    Candidate lists larger than ``list_words`` are split before scanning. This affects performance, never the result.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5
    list_words: int = 1024

    def __post_init__(self):
        if (
            min(self.min_length, self.min_count, self.list_words) < 1
            or self.dominance < 2
        ):
            raise ValueError(
                "lengths and counts must be at least 1, and a form at least twice as frequent"
            )


class SortedWords:
    """A sorted word list with its longest common prefix (LCP) array, ``common``, measured in code points."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        self.common = [0, *(len(commonprefix(pair)) for pair in pairwise(words)), -1]
        # Skip pointers: for each word, the index of the next word with a smaller LCP value.
        self.onward = list(range(1, len(words) + 1))
        for index in reversed(range(len(words))):
            self.onward[index] = self._beyond(index, self.common[index])

    def _beyond(self, index: int, prefix_length: int) -> int:
        """Return the index of the next word after ``index`` that differs in its first ``prefix_length`` code points."""
        index += 1
        while self.common[index] >= prefix_length:
            index = self.onward[index]
        return index

    def one_edit_from(self, query: str) -> Iterator[int]:
        """Yield the indices of words at Levenshtein distance exactly 1 from ``query``, measured in code points."""
        # Row d holds the distances from a word's prefix of length d to the query's prefixes of length d - 1, d, d + 1.
        dp_rows = [(2, 0, 1)]
        query_chars = [None, *query, None, None, None]
        index = 0
        while index < len(self.words):
            word = self.words[index]
            depth = self.common[index]
            del dp_rows[depth + 1 :]
            lower_diag, main_diag, upper_diag = dp_rows[depth]
            for char in word[depth:]:
                lower_diag = min(
                    lower_diag + (char != query_chars[depth]), main_diag + 1
                )
                main_diag = min(
                    main_diag + (char != query_chars[depth + 1]),
                    upper_diag + 1,
                    lower_diag + 1,
                )
                upper_diag = min(
                    upper_diag + (char != query_chars[depth + 2]), main_diag + 1
                )
                depth += 1
                if lower_diag > 1 and main_diag > 1 and upper_diag > 1:
                    index = self._beyond(index, depth)
                    break
                dp_rows.append((lower_diag, main_diag, upper_diag))
            else:
                if (
                    abs(len(query) - depth) <= 1
                    and dp_rows[depth][len(query) - depth + 1] == 1
                ):
                    yield index
                index += 1


def letter_runs(docs: DataFrame) -> DataFrame:
    """Tokenize texts into one (``doc_id``, ``word``) row per sequence of Latin letters, lowercasing only A-Z."""
    lowered = translate("text", ascii_uppercase, ascii_lowercase)
    words = select_texts(docs).select(
        "doc_id",
        explode_outer(regexp_extract_all(lowered, lit(LETTERS_PATTERN), 0)).alias(
            "word"
        ),
    )
    return words.filter("word IS NOT NULL")


def count_words(
    occurrences: DataFrame, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its occurrence count ``n``."""
    long_words = occurrences.filter(char_length("word") >= spelling.min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= spelling.min_count)
    )


def _split_by_halves(entries: DataFrame) -> DataFrame:
    """Assign each entry to two sublists, one keyed by each half of ``rest``, and strip that half from ``rest``."""
    halves = entries.selectExpr(
        "*",
        "int(span div 2) AS head",
        "int((span + 1) div 2) AS tail",
        "length(rest) AS size",
    )
    return halves.selectExpr(
        "word",
        "n",
        """stack(2, concat(list, '>', left(rest, head)), right(rest, size - head), tail,
                    concat(list, '<', right(rest, tail)), left(rest, size - tail), head) AS (list, rest, span)""",
    )


def _build_candidate_lists(vocabulary: DataFrame, max_list_size: int) -> DataFrame:
    """Build candidate lists whose words differ only in ``rest``, which has ``span`` or ``span + 1`` code points.

    Each ``list`` is split until it fits ``max_list_size`` or its span is 1, where the alphabet bounds its size.
    """
    spans = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word) - 1, length(word))) AS span"
    )
    entries = spans.selectExpr(
        "word", "n", "string(span) AS list", "word AS rest", "span"
    )
    finished = []
    while True:
        sizes = entries.filter("span > 1").groupBy("list").count()
        oversized = settle(sizes.filter(col("count") > max_list_size).select("list"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, finished, entries)
        finished.append(lookup(entries, oversized, "list", "left_anti"))
        entries = settle(
            _split_by_halves(lookup(entries, oversized, "list", "left_semi"))
        )


def _scan_lists(entries: Iterator[tuple]) -> Iterator[tuple]:
    """Query each sorted list with its shorter words and yield every pair at edit distance 1 in both directions."""
    for (_, span), members in groupby(entries, itemgetter(0, 1)):
        _, _, remainders, words, counts = zip(*members)
        word_index = SortedWords(remainders)
        for query_idx in (
            i
            for i, remainder in enumerate(remainders)
            if len(remainder) == span and len(remainders) > 1
        ):
            for match_idx in word_index.one_edit_from(remainders[query_idx]):
                yield words[query_idx], words[match_idx], counts[match_idx]
                if len(remainders[match_idx]) > span:
                    yield words[match_idx], words[query_idx], counts[query_idx]


def find_similar_words(
    vocabulary: DataFrame, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Given distinct words and counts ``n``, return ``word``, ``near`` and ``near_n`` for pairs at edit distance 1."""
    entries = _build_candidate_lists(vocabulary, spelling.list_words).select(
        "list", "span", "rest", "word", "n"
    )
    # Set the partition count explicitly: the rows are small but CPU-intensive, which AQE cannot account for.
    num_partitions = int(
        vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_entries = entries.repartition(num_partitions, "list").sortWithinPartitions(
        "list", "rest"
    )
    return map_rows(
        sorted_entries, _scan_lists, "word string, near string, near_n long"
    ).distinct()


def _resolve_roots(words: DataFrame, dominance: int) -> DataFrame:
    """Resolve ``form`` chains to their roots by pointer jumping. Each hop multiplies the count, bounding the depth."""
    min_count, max_count = (
        words.filter("form IS NOT NULL").agg(F.min("n"), F.max("form_n")).first()
    )
    max_depth = (
        math.ceil(math.log(max_count / min_count, dominance)) if max_count else 1
    )
    roots = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    for _ in range((max_depth - 1).bit_length()):
        next_hops = lookup(roots, roots.toDF("root", "further"), "root", "left")
        roots = settle(next_hops.selectExpr("word", "coalesce(further, root) AS root"))
    return words.join(roots, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )


@settled
def group_variants(
    occurrences: DataFrame, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Group spelling variants, given a DataFrame with one row per ``word`` occurrence.

    Returns each qualifying ``word`` with its count ``n`` and its number of neighbours at edit distance 1, ``n_near``.
    ``form`` is the most frequent neighbour (ties broken by code point order) and ``form_n`` is its count; both are
    null unless that count meets the dominance ratio. ``root`` is the end of the ``form`` chain, or the word itself if
    it has no form.

    Null words are dropped, and long words are not truncated. Empty input returns no rows, and extra columns are
    ignored.
    """
    vocabulary = settle(count_words(occurrences, spelling))
    best_match = expr("min(struct(-near_n AS negated, near)) AS best")
    neighbours = (
        find_similar_words(vocabulary, spelling)
        .groupBy("word")
        .agg(count("*").alias("n_near"), best_match)
    )
    is_dominant = f"-best.negated >= {spelling.dominance} * n"
    words = vocabulary.join(neighbours, "word", "left").selectExpr(
        "word",
        f"if({is_dominant}, best.near, null) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({is_dominant}, -best.negated, null) AS form_n",
    )
    return _resolve_roots(settle(words), spelling.dominance).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def spelling_variants(
    docs: DataFrame, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Tokenize all documents and apply :func:`group_variants` to their words.

    Every row is counted, including duplicates and rows with a null ID. Null or empty text contributes no words, and
    long texts are not truncated. Empty input returns no rows, and extra columns are ignored.
    """
    return group_variants(letter_runs(docs), spelling)
