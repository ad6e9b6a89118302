"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_key() -> Column:
    """Hash the ``text`` column into a key, so that duplicate texts are processed only once."""
    return F.xxhash64(null_to_empty("text"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline it into the lambdas in ``func`` and recompute it for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a numeric array. 0 must be the identity of ``combine``.

    Appending to an array would copy it at every step, so this instead makes about log(n) passes,
    doubling the stride each time (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            return combine(value, F.coalesce(F.get(acc, index - stride), F.lit(0)))

        return F.transform(acc, combine_with_previous)

    return evaluate_once(
        values, lambda bound: F.aggregate(_doubling_steps(bound), bound, scan_step)
    )


def sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an array sorted in ascending order contains ``value``, using binary search."""

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) < value, index + step
        ).otherwise(index)

    lower_bound = F.aggregate(
        F.reverse(_doubling_steps(sorted_array)), F.lit(0), search_step
    )
    return F.coalesce(F.get(sorted_array, lower_bound) == value, F.lit(False))


def substrings(text: Column | str, ranges: Column | str) -> Column:
    """Extract the substring for each ``[start, end)`` range of code points.

    ``substring`` would rescan the text from the start for each range; UTF-32 allows random access.
    """

    def extract_range(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(
            encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

    def extract_ranges(encoded: Column) -> Column:
        return F.transform(
            ranges, lambda span: extract_range(encoded, span["start"], span["end"])
        )

    return evaluate_once(F.encode(text, "UTF-32"), extract_ranges)


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    columns = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_columns`, adding or replacing result columns."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def _doubling_steps(array: Column) -> Column:
    """Return the powers of two 1, 2, 4, ... until their sum is at least the array's size."""
    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1)) + 0.5).cast("int")
    )
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
