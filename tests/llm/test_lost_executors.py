"""Check that query results stay correct when shuffle files are lost mid-read."""

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat_template import format_conversations
from footfall.llm.queries import archived_pages, packed_tokens, personal_data_spans
from footfall.llm.tables import read_table
from footfall.session import session_settings
from tests.support import to_sorted_rows
from tests.test_lost_executors import collect_with_shuffle_loss


def formatted_conversations(spark, data_dir):
    turns_df = read_table(spark, data_dir, "conversations")
    return format_conversations(
        turns_df.withColumns({"position": turns_df["turn"], "step": F.lit(0)})
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [archived_pages, packed_tokens, personal_data_spans, formatted_conversations],
)
def test_result_is_unchanged_after_shuffle_file_loss(spark, data_root, query):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = query(spark, str(data_root / "sf0.001"))
        assert to_sorted_rows(collect_with_shuffle_loss(result_df)) == to_sorted_rows(
            result_df.select("*")
        )
