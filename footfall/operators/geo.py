"""IP geolocation against a range table, and validation of new releases of that table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import address_number
from footfall.operators.cumulative import add_running_totals
from footfall.sources import schemas
from footfall.sources.scratch import checkpoint

LOCATION_COLUMNS = ("country", "city", "latitude", "longitude")

# The IPv4 address space is split into 2^18 blocks of 2^14 addresses.
_BLOCK_BITS = 14
_LAST_BLOCK = 2 ** (32 - _BLOCK_BITS) - 1

_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def geolocate(df: DataFrame, ranges: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add ``ip_num``, ``located`` and the location of the range containing each row's IP address.

    Unmatched rows are kept. Pass one row per address rather than one per request, so that a
    high-traffic address is looked up only once.
    """
    ip_num_df = df.withColumn("ip_num", address_number(F.col(ip_col)))
    return join_ip_ranges(
        ip_num_df, ranges.select("ip_start", "ip_end", *LOCATION_COLUMNS), "ip_num"
    ).select(
        *df.columns,
        "ip_num",
        F.col("ip_start").isNotNull().alias("located"),
        *LOCATION_COLUMNS,
    )


def join_ip_ranges(df: DataFrame, ranges: DataFrame, ip_num_col: str) -> DataFrame:
    """Left join each row to the range that contains the numeric IP address in ``ip_num_col``.

    Ranges are replicated for each address block they overlap, which turns the range join into an
    equi-join. For disjoint ranges this adds fewer than 2^18 rows.
    """
    range_blocks = F.sequence(address_block("ip_start"), address_block("ip_end"))
    join_condition = [
        address_block(ip_num_col) == F.col("_block"),
        F.col(ip_num_col).between(F.col("ip_start"), F.col("ip_end")),
    ]
    return df.join(
        ranges.withColumn("_block", F.explode(range_blocks)), join_condition, "left"
    ).drop("_block")


def address_block(ip_num_col: str) -> Column:
    """Return the block index of a numeric IP address, clamped to the IPv4 address space."""
    block = F.shiftright(ip_num_col, _BLOCK_BITS)
    return F.when(block < 0, 0).when(block > _LAST_BLOCK, _LAST_BLOCK).otherwise(block)


def validate_release(release: DataFrame) -> DataFrame:
    """Validate each record of a release and add its ``verdict``. Accepted ranges never overlap.

    The verdict is the first match among ``bad_address``, ``reversed``, ``bad_coordinate``,
    ``repeat`` (a duplicate of an earlier record), ``overlap`` (which rejects both ranges) and
    ``accepted``. Coordinates are null for rejected records.
    """
    dedup_columns = [
        name
        for name in schemas.columns(schemas.GEO_RELEASE_SCHEMA)
        if name != "line_no"
    ]
    start, end = F.col("ip_start"), F.col("ip_end")
    validation_error = (
        F.when(start.isNull() | end.isNull(), "bad_address")
        .when(start > end, "reversed")
        .when(
            _is_invalid_coordinate("latitude", 90)
            | _is_invalid_coordinate("longitude", 180),
            "bad_coordinate",
        )
    )
    bounds = {
        "ip_start": address_number(F.col("first_ip")),
        "ip_end": address_number(F.col("last_ip")),
    }
    records = checkpoint(
        release.withColumns(bounds).withColumn("defect", validation_error)
    )
    deduplicated_ranges = (
        records.filter(F.col("defect").isNull())
        .groupBy(*dedup_columns, "ip_start", "ip_end")
        .agg(F.min("line_no").alias("line_no"))
        .select("line_no", "ip_start", "ip_end")
    )
    verdict = (
        F.when(F.col("defect").isNotNull(), F.col("defect"))
        .when(F.col("n_touching").isNull(), "repeat")
        .when(F.col("n_touching") > 1, "overlap")
        .otherwise("accepted")
    )
    is_accepted = F.col("verdict") == "accepted"
    coordinates = {
        c: F.when(is_accepted, F.col(c).try_cast("double"))
        for c in ("latitude", "longitude")
    }
    return (
        records.join(
            _count_overlaps(checkpoint(deduplicated_ranges)), "line_no", "left"
        )
        .withColumn("verdict", verdict)
        .withColumns(coordinates)
        .select(
            "line_no",
            "verdict",
            "ip_start",
            "ip_end",
            "first_ip",
            "last_ip",
            *LOCATION_COLUMNS,
        )
    )


def get_accepted_ranges(validated_df: DataFrame) -> DataFrame:
    """Return the records accepted by :func:`validate_release` as a table for :func:`geolocate`."""
    return validated_df.filter("verdict = 'accepted'").select(
        *schemas.columns(schemas.GEO_RANGES_SCHEMA)
    )


def require_disjoint(ranges: DataFrame) -> DataFrame:
    """Return ``ranges`` unchanged, or raise ``ValueError`` if any overlap or are duplicated."""
    valid_ranges = ranges.filter("ip_start <= ip_end").withColumn(
        "line_no", F.col("ip_start")
    )
    overlapping_ranges = _count_overlaps(valid_ranges).filter("n_touching > 1")
    n_overlapping, first_ip_start = overlapping_ranges.agg(
        F.count("*"), F.min("line_no")
    ).first()
    if n_overlapping:
        raise ValueError(
            f"{n_overlapping} location ranges overlap or repeat; the first starts at number {first_ip_start}."
        )
    return ranges


def _count_overlaps(ranges: DataFrame) -> DataFrame:
    """Count the ranges that overlap each range, including itself.

    The count is the number of ranges that start at or before its end, minus the number that end
    before its start. A sweep line with two running totals computes this without a self-join.
    """
    bounds = ranges.selectExpr(
        "stack(2, ip_start, 1, 0, ip_end, 0, 1) AS (bound, starts, ends)"
    )
    bounds = bounds.groupBy("bound").agg(
        *(F.sum(c).alias(c) for c in ("starts", "ends"))
    )
    cumulative_counts = checkpoint(
        add_running_totals(
            bounds, ["starts", "ends"], order=["bound"], block=address_block("bound")
        )
    )
    return (
        ranges.join(
            cumulative_counts.selectExpr("bound AS ip_end", "cum_starts AS begun"),
            "ip_end",
        )
        .join(
            cumulative_counts.selectExpr(
                "bound AS ip_start", "cum_ends - ends AS ended"
            ),
            "ip_start",
        )
        .selectExpr("line_no", "begun - ended AS n_touching")
    )


def _is_invalid_coordinate(column: str, max_degrees: int) -> Column:
    raw_value = F.col(column)
    is_valid = raw_value.rlike(_DECIMAL_PATTERN) & (
        F.abs(raw_value.try_cast("double")) <= max_degrees
    )
    return raw_value.isNotNull() & (raw_value != "") & ~is_valid
