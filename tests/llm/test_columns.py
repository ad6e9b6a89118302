import random
from itertools import accumulate

from pyspark.sql import functions as F

from footfall.llm.columns import sorted_array_contains, prefix_scan, substrings
from footfall.sources.formats import create_literal_table


def test_prefix_scan_computes_cumulative_sum_and_max(spark):
    rng = random.Random(0)
    arrays = [(rng.choices(range(50), k=length),) for length in range(70)]
    numbers = F.col("numbers")
    result_df = create_literal_table(spark, arrays, "numbers ARRAY<INT>").select(
        numbers,
        prefix_scan(numbers, lambda a, b: a + b),
        prefix_scan(numbers, F.greatest),
    )
    for values, sums, maxima in result_df.collect():
        assert (sums, maxima) == (
            list(accumulate(values)),
            list(accumulate(values, max)),
        )


def test_sorted_array_contains_matches_only_present_elements(spark):
    arrays = [(list(range(0, 2 * length, 2)),) for length in range(35)] + [(None,)]
    matches_col = F.filter(
        F.sequence(F.lit(-1), F.lit(70)),
        lambda n: sorted_array_contains(F.col("numbers"), n),
    )
    result_df = create_literal_table(spark, arrays, "numbers ARRAY<INT>").select(
        "numbers", matches_col
    )
    assert all(matches == (numbers or []) for numbers, matches in result_df.collect())


def test_substrings_index_by_code_point_and_preserve_byte_order_marks(spark):
    text = "\ufeffa😀\ufeff\ufffeé\x00世"
    ranges = [(start, end) for end in range(len(text) + 1) for start in range(end + 1)]
    schema = "text STRING, ranges ARRAY<STRUCT<start: INT, end: INT>>"
    df = spark.createDataFrame(
        [(text, ranges), ("", [(0, 0)]), (None, [(0, 1)])], schema
    )
    actual = [slices for (slices,) in df.select(substrings("text", "ranges")).collect()]
    assert actual == [[text[start:end] for start, end in ranges], [""], [None]]
