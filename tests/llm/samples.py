"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plain_sql import get_statement

SYLLABLES = "ba be di do fu ga ké la mi ño pa ru sa ti vö ze".split()

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """size block shard score words spans digest line number component length start kept next prefix
    document text_hash _place _band removed_lines n_words fingerprint label is_trusted position found item_id item_ids
    word n list terms counts hash rank""".split()


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of the text with random words replaced, dropped or repeated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"x{rng.randrange(50)}"], [], [words[i]] * 2])
    return " ".join(words)


def documents(spark: SparkSession, texts: dict | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``source`` from tuples or a dict of texts keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else texts
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def items(spark: SparkSession, texts: dict | Iterable[tuple]) -> DataFrame:
    """Build a benchmark DataFrame of ``item_id`` and ``text``, with extra columns to test name collisions."""
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in ("doc_id", "block", "before", "_band", "score")
    )
    return documents(spark, texts).selectExpr(
        "doc_id AS item_id", "text", *extra_columns
    )


EDGE_CASE_TEXTS = {
    -5: None,
    0: "",
    1: " \t\r\n\n\x0b\x0c",
    2: "one",
    3: "É\xa0é \U0001f600\u2028 \x00 end\r\nend\r\n",
    4: generate_text(1, 150),
    5: generate_text(1, 150),
    6: "a" * 3000,
    7: "ha " * 400,
    2**62: generate_text(2, 30_000, line_words=10_000),
}
# The texts above, plus one duplicate row and two rows with a null ID.
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (3, EDGE_CASE_TEXTS[3]),
    (None, generate_text(3, 80)),
    (None, None),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS``, with null sources and extra columns to test name collisions."""
    return documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def run_reference_sql(query: Callable, corpus_dir: Path) -> list[tuple]:
    """Run the query's reference SQL on a corpus in DuckDB and return the sorted rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return sort_nulls_first(connection.sql(get_statement(query)).fetchall())


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
