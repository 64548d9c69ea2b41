"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staycast.sources.tables import local_table

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "score found text_digest fingerprint root runs lines line new_text document verdict position start shard "
    "depth prefix leaks findings label features draw pieces piece item place n_bytes whole a.b odd`name"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with a skewed word frequency distribution. Deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_make_word(int(vocabulary ** rng.random())) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnps"[int(digit)] + "aeiou"[word_id % 5] for digit in str(word_id)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n \n"),
    (4, "12345 --- !!!"),
    (5, "x"),
    (6, "Ünïcödé ΟΔΟΣ İstanbul 漢字かな 🙂 é a b c\x00d\x0be <|endoftext|> end"),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (8, generate_text(7, 40)),
    (8, generate_text(8, 40)),
    (None, generate_text(9, 40)),
    (None, None),
    (-(2**63), generate_text(10, 30)),
    (2**63 - 1, "z" * 70_000),
    (11, "\n".join(generate_text(seed, 50) for seed in range(100, 1500))),
]


def documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    df = local_table(spark, rows, "doc_id bigint, text string")
    return df.select(
        "*", *[lit("own").alias(name) for name in CLASHING_COLUMNS if clashing]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_columns_untouched(df: DataFrame) -> None:
    assert df.columns[: 2 + len(CLASHING_COLUMNS)] == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
    ]
    assert {row[name] for row in df.collect() for name in CLASHING_COLUMNS} == {"own"}
