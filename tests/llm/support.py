"""Helpers for building small synthetic corpora and checking queries against reference SQL."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\nand\x0bmore\x0c ",
    "It's ÉTÉ: ΟΔΟΣ İstanbul straße \ufb01n é \u0301x no break 12345",
    "漢字とかな、🙂🙂 and \x00 a literal ▁ mark ▁ ▁▁  x <s> </s> <unk> <0x41> \ufeff\ufffd",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "the same text",
    "the same text",
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("foreign") for name in (*names, "salt", "members")}
    )


def words(
    count: int, seed: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def make_prose(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(df.toArrow(), expected)
