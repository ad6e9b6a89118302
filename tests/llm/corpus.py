"""Small test corpora. All text, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.formats import create_literal_table

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "node",
    "count",
    "label",
    "tokens",
    "found",
    "_salt",
    "a.b",
)


def random_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=5)) for _ in range(n_words))


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "one"),
    (904, "Ünïcödé 世界 😀 e\u0301 İ ΟΔΟΣ \x00 zero"),
    (905, random_text(60_000, seed=905)),
    (906, "x" * 200_000),
    (907, random_text(30, seed=907)),
    (907, random_text(30, seed=907)),
    (908, random_text(30, seed=908)),
    (908, random_text(30, seed=909)),
    (None, random_text(30, seed=910)),
    (-(2**63), random_text(30, seed=911)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_literal_table(spark, list(rows), "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ]


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )
