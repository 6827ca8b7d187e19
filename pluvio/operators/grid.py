"""Monthly rainfall of gauges on a regular map grid.

Every gauge generates the few grid cells whose centre it reaches, so gauges and
cells are never compared with each other, and no cell exists that no gauge reaches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import geo

CELL_DEGREES = 0.25
REACH_KM = 50.0
MIN_DISTANCE_KM = 1.0


def reached_cells(master: DataFrame, cell_degrees: float = CELL_DEGREES, reach_km: float = REACH_KM) -> DataFrame:
    """``station``, ``cell_lat``, ``cell_lon`` and ``distance_km`` of every cell centre within reach.

    Cells border on multiples of their size, which must divide 180 degrees.  Longitudes wrap around.
    """
    angle = reach_km / geo.EARTH_RADIUS_KM
    rows, columns = round(180 / cell_degrees), round(360 / cell_degrees)
    reach = math.ceil(math.degrees(angle) / cell_degrees) + 1
    gauges = master.where("lat IS NOT NULL AND lon IS NOT NULL").select("station", "lat", "lon")
    row = F.floor((F.col("lat") + 90) / cell_degrees)
    bands = gauges.select("*", F.explode(F.sequence(F.greatest(row - reach, F.lit(0)), F.least(row + reach, F.lit(rows - 1)))).alias("row"))
    cell_lat = (F.col("row") + 0.5) * cell_degrees - 90
    # How far east and west the reach extends at the latitude of the centres; near a pole, all around.
    across = (F.lit(math.sin(angle / 2) ** 2) - F.pow(F.sin(F.radians(cell_lat - F.col("lat")) / 2), 2)) / (
        F.cos(F.radians("lat")) * F.cos(F.radians(cell_lat))
    )
    half = F.degrees(2 * F.asin(F.sqrt(F.least(F.greatest(across, F.lit(0.0)), F.lit(1.0))))) / cell_degrees
    column = F.floor((F.col("lon") + 180) / cell_degrees)
    width = F.least(F.ceil(half) + 1, F.lit(columns // 2))
    cells = bands.select(
        "station", "lat", "lon", cell_lat.alias("cell_lat"),
        F.explode(F.array_distinct(F.transform(F.sequence(column - width, column + width), lambda c: F.pmod(c, F.lit(columns))))).alias("column"),
    ).withColumn("cell_lon", (F.col("column") + 0.5) * cell_degrees - 180)
    distance = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("cell_lat"), F.col("cell_lon"))
    return cells.select("station", "cell_lat", "cell_lon", distance.alias("distance_km")).where(F.col("distance_km") <= reach_km)


def gridded_monthly_rainfall(totals: DataFrame, master: DataFrame) -> DataFrame:
    """Mean of the monthly totals around each cell, weighted by the inverse square of the distance.

    ``totals`` has ``station``, ``period`` and ``total_mm``; months without a total take no part.
    """
    near = F.greatest(F.col("distance_km"), F.lit(MIN_DISTANCE_KM))
    weight = 1 / (near * near)
    return (
        totals.where("total_mm IS NOT NULL").select("station", "period", "total_mm").join(reached_cells(master), "station")
        .groupBy("cell_lat", "cell_lon", "period")
        .agg(
            (F.sum(F.col("total_mm") * weight) / F.sum(weight)).alias("rain_mm"),
            F.count(F.lit(1)).alias("gauges"), F.min("distance_km").alias("nearest_km"),
        )
    )
