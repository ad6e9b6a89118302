"""Exact geographic nearest-neighbor search without a cross join of points and sites.

Sites are projected onto the unit sphere and indexed in an octree of nested cubes. The search
descends with one equi-join per level and prunes the cubes that cannot contain the nearest site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.places import great_circle_km, unit_vector
from footfall.operators.spread import spread
from footfall.sources.scratch import stage

COORDINATES = ("latitude", "longitude")

# Bits per axis of the cube grid at each level: from the eight octants down to about 24 metres.
_LEVELS = (1, 4, 7, 10, 13, 16, 19)
_AXES = ("x", "y", "z")

# The search stops at the first level at which no cube contains more sites than this.
SITES_PER_CUBE = 32

# Distances equal to this many decimals of a kilometre are tied, and tied sites are never pruned.
_TIE_DECIMALS = 9
_PRUNING_SLACK = 1e-9


def find_nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the nearest row of ``sites`` for each distinct coordinate pair in ``points``.

    Returns ``latitude``, ``longitude``, ``site_latitude``, ``site_longitude``, ``distance_km`` and
    the site's other columns. Ties are broken by lower latitude, then lower longitude. Rows without
    finite coordinates are ignored.
    """
    attribute_columns = [name for name in sites.columns if name not in COORDINATES]
    sites = stage(_add_cartesian_coordinates(sites))
    cubes = stage(_build_octree(sites))
    max_overfull_level = (
        cubes.filter(F.col("n_sites") > SITES_PER_CUBE).agg(F.max("level")).first()[0]
    )
    depth = min((max_overfull_level or 0) + 1, len(_LEVELS) - 1)

    octants = F.explode(F.sequence(F.lit(0), F.lit(7).cast("long")))
    points = spread(points.select(*COORDINATES).distinct(), *COORDINATES)
    candidates = _add_cartesian_coordinates(points).withColumn("cube", octants)
    for level in range(1, depth + 1):
        candidates = _refine_candidates(
            candidates, cubes.filter(F.col("level") == level)
        )

    indexed_sites = sites.select(
        _cube_id(_LEVELS[depth]).alias("cube"),
        *(F.col(name).alias(f"site_{name}") for name in COORDINATES),
        *attribute_columns,
    )
    distance = great_circle_km(
        *map(F.col, (*COORDINATES, "site_latitude", "site_longitude"))
    )
    result_columns = [
        "site_latitude",
        "site_longitude",
        "distance_km",
        *attribute_columns,
    ]
    return (
        candidates.join(indexed_sites, "cube")
        .withColumn("distance_km", distance)
        .groupBy(*COORDINATES)
        .agg(
            F.min(
                F.struct(F.round("distance_km", _TIE_DECIMALS), *result_columns)
            ).alias("best")
        )
        .select(*COORDINATES, *(f"best.{name}" for name in result_columns))
    )


def _add_cartesian_coordinates(df: DataFrame) -> DataFrame:
    vector = unit_vector(*map(F.col, COORDINATES))
    return df.withColumns(dict(zip(_AXES, vector))).filter(F.abs("x") <= 1)


def _cube_id(bits: int) -> Column:
    """Return the ID of the cube that contains a point, on a grid of 2^bits cubes per axis."""
    cubes_per_axis = 2**bits
    cube_id = F.lit(0)
    for axis in _AXES:
        cube_id = cube_id * cubes_per_axis + F.least(
            F.floor((F.col(axis) + 1) * (cubes_per_axis / 2)), F.lit(cubes_per_axis - 1)
        )
    return cube_id


def _build_octree(sites: DataFrame) -> DataFrame:
    """Return each non-empty cube below the octants, with its parent and its sites' bounding sphere."""
    site_paths = sites.withColumn(
        "path", F.array(*(_cube_id(bits) for bits in _LEVELS))
    )
    squared_diagonal = sum((F.max(axis) - F.min(axis)) ** 2 for axis in _AXES)
    return (
        site_paths.select(*_AXES, "path", F.posexplode("path").alias("level", "child"))
        .filter("level > 0")
        .groupBy("level", F.get("path", F.col("level") - 1).alias("cube"), "child")
        .agg(
            F.count("*").alias("n_sites"),
            (F.sqrt(squared_diagonal) / 2).alias("radius"),
            *(((F.min(axis) + F.max(axis)) / 2).alias(f"mid_{axis}") for axis in _AXES),
        )
    )


def _refine_candidates(candidates: DataFrame, cubes: DataFrame) -> DataFrame:
    """Replace candidate cubes with their children, pruning those entirely farther than another."""
    center_distance = F.sqrt(
        sum((F.col(axis) - F.col(f"mid_{axis}")) ** 2 for axis in _AXES)
    )
    upper_bound = F.min(center_distance + F.col("radius")).over(
        Window.partitionBy(*COORDINATES)
    )
    return (
        candidates.join(cubes, "cube")
        .withColumn("sure_reach", upper_bound)
        .filter(
            center_distance - F.col("radius") <= F.col("sure_reach") + _PRUNING_SLACK
        )
        .select(*COORDINATES, *_AXES, F.col("child").alias("cube"))
    )
