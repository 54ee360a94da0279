"""Select documents that resemble trusted text more than the raw corpus, using only DataFrame operations.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): unigrams and bigrams are
hashed into a fixed number of buckets, giving one multinomial for the trusted texts and one for the whole corpus.
A document's score is its mean log-likelihood ratio per n-gram, and a fixed threshold replaces the sampling step.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    broadcast,
    char_length,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    inline_outer,
    isnotnull,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    read_documents,
    read_labels,
    text_or_empty,
    select_texts,
    words,
)
from tillhouse.llm.steps import let, settle
from tillhouse.operators.joins import lookup

# A token is a sequence of ASCII punctuation or a sequence of any other non-whitespace characters.
TOKEN_PATTERN = r"[^\x00-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+"
SYMBOLS = "#*$%&|<>"
# Broadcast size limits: buckets in the log-ratio table, and 64-bit words in the Bloom filter of trusted IDs.
MOST_BUCKETS, FILTER_WORDS = 1 << 22, 1 << 20


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and scoring parameters.

    Each multinomial is interpolated with the raw one using weight ``smoothing``, so an n-gram missing from the trusted
    texts is penalized by at most -log(``smoothing``). Text resembling the trusted set scores slightly above 0, or
    slightly below if that set is small; ``min_score`` allows for this.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.2
    buckets: int = 10_000
    smoothing: float = 0.01

    def __post_init__(self):
        if not 0 < self.buckets <= MOST_BUCKETS or not 0 < self.smoothing <= 1:
            raise ValueError(
                f"there must be 1 to {MOST_BUCKETS} buckets, and smoothing above 0 and at most 1"
            )


def _slice_from(array: Column, offset: int) -> Column:
    return F.slice(array, offset + 1, size(array))


def _duplicate_values(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return all occurrences of duplicate values, found by sorting and comparing adjacent elements."""

    def find_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return are_equal(value, get(sorted_values, i - 1)) | are_equal(
                value, get(sorted_values, i + 1)
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), find_duplicates)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as longs, with a hash in the high bits and the start index in the low bits. Only those
    that share a hash are then compared as text.
    """

    def pack_trigram(third_word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(all_words[start], all_words[start + 1], third_word).cast("long"),
                32,
            )
            + start
        )

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", *(all_words[start + offset] for offset in range(3)))
        return struct(trigram.alias("words"), start.alias("start"))

    keys = transform(_slice_from(all_words, 2), pack_trigram)
    candidates = _duplicate_values(
        keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    starts = _duplicate_values(
        transform(candidates, unpack_trigram), lambda a, b: a["words"] == b["words"]
    )["start"]
    return size(
        array_distinct(
            flatten(
                transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def _surface_counts() -> dict[str, Column]:
    """Build the expressions for basic text statistics from the ``text`` and ``words`` columns."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return {
        "n_words": size("words"),
        "word_chars": char_length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")),
        "n_dup_lines": let(
            lines, lambda array: size(array) - size(array_distinct(array))
        ),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }


def _hashed_ngrams(df: DataFrame, num_buckets: int, *cols: str) -> DataFrame:
    """Return one row per unigram and bigram, with its hash ``bucket`` and the passthrough columns ``cols``."""
    tokens = df.select(
        *cols, regexp_extract_all("text", lit(TOKEN_PATTERN), 0).alias("token")
    )
    pairs = tokens.select(
        *cols,
        inline_outer(arrays_zip("token", _slice_from(col("token"), 1).alias("next"))),
    )
    hashes = when(isnotnull("token"), F.hash("token")), when(
        isnotnull("next"), F.hash("token", "next")
    )
    ngrams = pairs.select(*cols, stack(lit(2), *hashes).alias("ngram")).filter(
        "ngram IS NOT NULL"
    )
    return ngrams.select(*cols, pmod("ngram", lit(num_buckets)).alias("bucket"))


def ratios_to_texts(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``log_ratio`` of trusted to raw probability for each ``bucket`` that occurs in ``docs``.

    All texts in both inputs are counted. If the trusted texts contain no tokens, every log ratio is 0.
    """
    raw = docs.select(text_or_empty().alias("text"), lit(True).alias("is_raw"))
    combined = raw.union(trusted.select(text_or_empty(), lit(False)))
    return _log_ratios(combined.withColumn("is_trusted", ~col("is_raw")), rules)


def _select_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Select the texts matching the distinct ``ids``. A fixed-size Bloom filter drops most others before the shuffle."""
    word_index = pmod(xxhash64("doc_id"), lit(FILTER_WORDS)).alias("word")
    mask = expr(" | ".join(f"shiftleft(1L, hash(doc_id, {seed}))" for seed in range(3)))
    bloom_filter = ids.groupBy(word_index).agg(bit_or(mask).alias("set_bits"))
    joined = (
        select_texts(docs).select("*", word_index).join(broadcast(bloom_filter), "word")
    )
    return (
        joined.filter(mask.bitwiseAND(col("set_bits")) == mask)
        .join(ids.hint("merge"), "doc_id")
        .select("text")
    )


def ratios_to_ids(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Like :func:`ratios_to_texts`, but ``trusted`` identifies a subset of ``docs`` by ``doc_id``."""
    ids = settle(trusted.select(col("doc_id").cast("long")).distinct())
    return ratios_to_texts(docs, _select_texts_by_id(docs, ids), rules)


def _log_ratios(df: DataFrame, rules: QualityRules) -> DataFrame:
    ngrams = _hashed_ngrams(df, rules.buckets, "is_raw", "is_trusted")
    count_exprs = count_if("is_raw").alias("raw"), count_if("is_trusted").alias(
        "trusted"
    )
    counts = settle(ngrams.groupBy("bucket").agg(*count_exprs))
    raw_total, trusted_total = counts.agg(F.sum("raw"), F.sum("trusted")).first()
    ratio = (
        col("trusted") / col("raw") * (raw_total / trusted_total)
        if trusted_total
        else lit(1.0)
    )
    smoothed = log(rules.smoothing + (1 - rules.smoothing) * ratio)
    return counts.filter("raw > 0").select("bucket", smoothed.alias("log_ratio"))


def _mean_log_ratios(df: DataFrame, ratios: DataFrame, num_buckets: int) -> DataFrame:
    """Compute each text's mean log ratio. Fixed-point sums (units of 1e-9) keep it independent of summation order."""
    scaled_ratios = ratios.selectExpr(
        "bucket", "bigint(round(log_ratio * 1e9)) AS billionths"
    )
    ngrams = _hashed_ngrams(df, num_buckets, "doc_id", "text_hash").join(
        broadcast(scaled_ratios), "bucket"
    )
    return ngrams.groupBy("doc_id", "text_hash").agg(
        (F.sum("billionths") / F.count("*") / 1e9).alias("score")
    )


def evaluate_documents(
    docs: DataFrame, ratios: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row's full text using ``ratios``, which must have been computed with the same ``rules``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    ``base_failed`` flags texts that are too short or too repetitive. The rest are marked ``kept`` if their ``score``
    is greater than or equal to the threshold.

    Null or empty text has zero counts, scores 0 and fails. Every row is evaluated, including duplicates and rows with
    a null ID. Empty input returns no rows, and extra columns are ignored.
    """
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    count_exprs = {
        name: count.cast("long") for name, count in _surface_counts().items()
    }
    text_stats = (
        texts.withColumn("words", words("text"))
        .withColumns(count_exprs)
        .drop("text", "words")
    )
    scores = _mean_log_ratios(texts, ratios, rules.buckets)
    scored = lookup(
        text_stats, scores, ["doc_id", "text_hash"], "left", null_safe=True
    ).fillna({"score": 0.0})
    failed = expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    is_accepted = ~failed & (col("score") >= rules.min_score)
    return scored.select(
        "doc_id",
        *count_exprs,
        failed.alias("base_failed"),
        is_accepted.alias("kept"),
        "score",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using documents with quality 1 as the trusted set."""
    docs = read_documents(spark, sf_dir)
    return evaluate_documents(
        docs, ratios_to_ids(docs, read_labels(spark, sf_dir).filter("quality = 1"))
    )
