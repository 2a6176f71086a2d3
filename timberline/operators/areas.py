"""Harvested area of worksites, as the convex hull of their stems' positions.

A hull can be merged from the hulls of parts. Each task reduces its stems to hull
corners, so a worksite with a large share of all stems is never gathered anywhere:
only corners meet, a few dozen from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions import stems as S
from timberline.schema import UNDER_BARK

METRES_PER_DEGREE = 111_320.0
#: Positions count as one line if their hull is this much smaller than the square of its extent.
FLAT = 1e-9


def positioned_stems(stems: DataFrame) -> DataFrame:
    """Distinct stems with ``Volume`` and their first position, from valid stem occurrences."""
    coordinate = S.first_coordinate("stem")
    return (
        stems.select(
            "worksite_id",
            S.stem_digest("stem").alias("content"),
            S.stem_volume("stem", UNDER_BARK).alias("Volume"),
            coordinate["Latitude"]["_VALUE"].alias("latitude"),
            coordinate["Longitude"]["_VALUE"].alias("longitude"),
        )
        .distinct()
        .drop("content")
    )


def hull(points: np.ndarray) -> np.ndarray:
    """Corners of the convex hull of ``(x, y)`` rows, counter-clockwise, without points on its edges."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points
    chains = []
    for ordered in (points.tolist(), points[::-1].tolist()):
        chain: list[list[float]] = []
        for x, y in ordered:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                chain.pop()
            chain.append([x, y])
        chains += chain[:-1]
    return np.array(chains)


def area_hectares(corners: np.ndarray) -> float:
    """Area within hull corners in degrees, on a plane that fits the latitude midway."""
    if len(corners) < 3:
        return 0.0
    x, y = (corners - corners[0]).T
    area = abs(x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2
    if area <= FLAT * np.ptp(corners, axis=0).max() ** 2:
        return 0.0
    middle = np.radians((corners[:, 1].min() + corners[:, 1].max()) / 2)
    return float(area * METRES_PER_DEGREE**2 * np.cos(middle) / 10_000)


def _corners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hull corners of each worksite among the rows of a task."""
    held: dict[str, np.ndarray] = {}
    for frame in frames:
        for worksite, rows in frame.groupby("worksite_id", sort=False):
            points = rows[["longitude", "latitude"]].to_numpy()
            held[worksite] = hull(np.concatenate([held[worksite], points]) if worksite in held else points)
        # A task may see very many worksites; what it has so far can go on as it is.
        if len(held) > 10_000:
            yield _rows(held)
            held = {}
    if held:
        yield _rows(held)


def _rows(held: dict[str, np.ndarray]) -> pd.DataFrame:
    points = np.concatenate(list(held.values()))
    names = np.repeat(np.array(list(held), dtype=object), [len(x) for x in held.values()])
    return pd.DataFrame({"worksite_id": names, "longitude": points[:, 0], "latitude": points[:, 1]})


def _area(frame: pd.DataFrame) -> pd.DataFrame:
    corners = hull(frame[["longitude", "latitude"]].to_numpy())
    return pd.DataFrame({"worksite_id": frame["worksite_id"][:1], "area_ha": [area_hectares(corners)]})


def worksite_harvested_area(stems: DataFrame) -> DataFrame:
    """Stems, volume, hull area and both per hectare, from :func:`positioned_stems`.

    Stems without a position count, but don't extend the area. It is 0 for fewer
    than three different positions, or positions on one line; nothing is given per
    hectare then.
    """
    totals = stems.groupBy("worksite_id").agg(F.count(F.lit(1)).alias("stems"), F.sum("Volume").alias("volume"))
    places = stems.where("latitude is not null and longitude is not null").select("worksite_id", "longitude", "latitude")
    corners = places.mapInPandas(_corners, "worksite_id string, longitude double, latitude double")
    areas = corners.groupBy("worksite_id").applyInPandas(_area, "worksite_id string, area_ha double")
    area = F.coalesce("area_ha", F.lit(0.0))
    per_area = lambda name: F.when(area > 0, F.col(name) / area)
    return totals.join(areas, "worksite_id", "left").select(
        "worksite_id", "stems", "volume", area.alias("area_ha"), per_area("stems").alias("stems_per_ha"), per_area("volume").alias("volume_per_ha")
    )
