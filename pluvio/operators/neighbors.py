"""Exact k nearest stations by great-circle distance without all pairs.

Stations are placed on the sphere in 3-D and counted in nested cubes whose sides
double from level to level.  Each station takes the smallest cube around it that
holds more than ``k`` stations, so cubes are small where stations crowd and large
where they are rare.  Its ``k`` nearest others are then nearer than that cube's
diagonal, which is less than two sides, and so lie in the 27 cubes of twice the
side around it.  Great-circle distance is a monotone function of straight-line
distance, so ranking by either agrees.

The smaller cubes within a chosen one hold at most ``k`` stations each.  This
bounds how many stations search the same cubes, and the pairs compared grow with
the number of stations and not with its square.  Of stations at one and the same
position only the first ``k + 1`` by name can be anybody's neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions import geo
from pluvio.session import cut_lineage

SMALLEST_CUBE_KM = 1 / 64
TOP_LEVEL = 20  # one cube of this level holds the whole sphere
CUBE = ["level", "cx", "cy", "cz"]
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def station_positions(master: DataFrame) -> DataFrame:
    """One position per master station: its row with the smallest lat, then lon."""
    return (
        master.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("station")
        .agg(F.min(F.struct("lat", "lon")).alias("p"))
        .select("station", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
    )


def _with_xyz(df: DataFrame) -> DataFrame:
    x, y, z = geo.unit_xyz(F.col("lat"), F.col("lon"))
    return df.select("station", x.alias("x"), y.alias("y"), z.alias("z"))


def _side(level: Column) -> Column:
    return F.lit(SMALLEST_CUBE_KM) * F.pow(F.lit(2.0), level)


def _cube(axis: str) -> Column:
    """Number of the cube of ``level`` along an axis, counted from the sphere's edge."""
    return F.floor((F.col(axis) + geo.EARTH_RADIUS_KM) / _side(F.col("level"))).alias(f"c{axis}")


def _in_cubes(points: DataFrame, first: int, last: int) -> DataFrame:
    """Every point with its cube at each level."""
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return levels.select("*", *[_cube(a) for a in "xyz"])


def candidate_pairs(points: DataFrame, k: int) -> DataFrame:
    """Pairs of stations that include the ``k`` nearest others of every station.

    ``points`` has ``station`` and its ``x``, ``y`` and ``z`` in km.  Each pair comes
    with its straight-line distance ``chord`` and the ``reach`` within which the ``k``
    nearest lie.
    """
    placed = _in_cubes(points, 0, TOP_LEVEL)
    full = placed.groupBy(*CUBE).count().where(F.col("count") > k).select(*CUBE)
    own = placed.join(full, CUBE, "left_semi").groupBy("station").agg(F.min("level").alias("own"))
    searching = points.join(own, "station", "left").withColumn("level", F.coalesce("own", F.lit(TOP_LEVEL)) + 1)
    offsets = F.array(*[F.array(*map(F.lit, o)) for o in _OFFSETS])
    probes = (
        searching.select("*", *[_cube(a) for a in "xyz"], F.explode(offsets).alias("o"))
        .select("station", "x", "y", "z", "level", *[(F.col(f"c{a}") + F.col("o")[i]).alias(f"c{a}") for i, a in enumerate("xyz")])
    )
    at_position = Window.partitionBy("x", "y", "z").orderBy("station")
    eligible = points.withColumn("turn", F.row_number().over(at_position)).where(F.col("turn") <= k + 1)
    others = _in_cubes(eligible.select("station", "x", "y", "z"), 1, TOP_LEVEL + 1).select(
        *CUBE, F.col("station").alias("neighbor"), *[F.col(a).alias(f"n_{a}") for a in "xyz"]
    )
    chord = F.sqrt(sum((F.pow(F.col(a) - F.col(f"n_{a}"), 2) for a in "xyz"), F.lit(0.0)))
    return (
        probes.join(others, CUBE)
        .where(F.col("station") != F.col("neighbor"))
        .select("station", "neighbor", chord.alias("chord"), _side(F.col("level")).alias("reach"))
    )


def nearest_stations(master: DataFrame, k: int = 5) -> DataFrame:
    """For each positioned station, its ``k`` nearest others (rank, neighbor, km);
    ties go to the smaller name, and fewer others give fewer rows."""
    points = cut_lineage(_with_xyz(station_positions(master)))
    by_distance = Window.partitionBy("station").orderBy("chord", "neighbor")
    near = (
        candidate_pairs(points, k)
        .where(F.col("chord") < F.col("reach"))
        .withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= k)
    )
    across = 2 * geo.EARTH_RADIUS_KM
    return near.select(
        "station",
        "rank",
        "neighbor",
        (F.lit(across) * F.asin(F.least(F.lit(1.0), F.col("chord") / across))).alias("distance_km"),
    )
