"""Per-row outcomes of the latest update to a stored table."""

from pyspark.sql import DataFrame

from footfall.sources.store import TableStore


def outcomes_table_name(table: str) -> str:
    """Return the name of the table with the key and ``outcome`` of each row in the last update."""
    return f"{table}_outcomes"


def read_with_outcomes(
    store: TableStore, table: str, default_outcome: str
) -> DataFrame:
    """Read a stored table with an ``outcome`` column. Untouched rows get ``default_outcome``."""
    df = store.read(table)
    outcomes = store.read(outcomes_table_name(table))
    join_keys = [name for name in outcomes.columns if name != "outcome"]
    return (
        df.join(outcomes, join_keys, "left")
        .fillna({"outcome": default_outcome})
        .select(*df.columns, "outcome")
    )
