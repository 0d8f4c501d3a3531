"""Project WGS84 coordinates to metres, using one UTM zone per city.

The projection uses Krueger's series to the fourth order, as given by Karney, "Transverse Mercator with
an accuracy of a few nanometers" (2011). Northern zones are used for both hemispheres, so northings are
negative south of the equator; distances are unaffected.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM grid parameters.
SEMI_MAJOR_AXIS = 6_378_137
FLATTENING = 1 / 298.257223563
CENTRAL_SCALE = 0.9996
FALSE_EASTING = 500_000
NORTHERN_EPSG_BASE = 32600

MAX_LATITUDE = 84
MAX_DEGREES_FROM_MERIDIAN = 10

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_METRES_PER_RADIAN = (
    CENTRAL_SCALE * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_HARMONICS = {
    2: _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    4: 13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    6: 61 * _N**3 / 240 - 103 * _N**4 / 140,
    8: 49561 * _N**4 / 161280,
}


def utm_zone_expr(lon: str) -> str:
    """Return a SQL expression for the EPSG code of the UTM zone containing a longitude."""
    return (
        f"int({NORTHERN_EPSG_BASE} + least(60, greatest(1, floor(({lon} + 186) / 6))))"
    )


def compute_city_zones(stops: DataFrame) -> DataFrame:
    """Return `city_id, utm`, with the EPSG code of the zone containing the mean longitude of each city's stops."""
    return stops.groupBy("city_id").agg(F.expr(f"{utm_zone_expr('avg(lon)')} AS utm"))


def route_zones(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Return `bus_id, city_id, utm` for routes in cities that have stops, with at most one row per route."""
    return routes.selectExpr("id AS bus_id", "city_id").join(
        compute_city_zones(stops), "city_id"
    )


def _meridian_offset_expr(end: str) -> str:
    return f"(lon{end} - (6 * (utm - {NORTHERN_EPSG_BASE}) - 183))"


def _in_bounds_expr(end: str) -> str:
    return f"abs(lat{end}) <= {MAX_LATITUDE} AND abs({_meridian_offset_expr(end)}) <= {MAX_DEGREES_FROM_MERIDIAN}"


def _with_utm_coordinates(df: DataFrame, end: str, sql_template: str) -> DataFrame:
    sin_lat = f"sin(radians(lat{end}))"
    delta_lon = f"radians({_meridian_offset_expr(end)})"
    easting_series = " + ".join(
        f"{coeff}D * cos({k} * xi) * sinh({k} * eta)" for k, coeff in _HARMONICS.items()
    )
    northing_series = " + ".join(
        f"{coeff}D * sin({k} * xi) * cosh({k} * eta)" for k, coeff in _HARMONICS.items()
    )
    return (
        df.selectExpr(
            "*",
            f"sinh(atanh({sin_lat}) - {_ECCENTRICITY}D * atanh({_ECCENTRICITY}D * {sin_lat})) AS tau",
        )
        .selectExpr(
            "*",
            f"atan2(tau, cos({delta_lon})) AS xi",
            f"atanh(sin({delta_lon}) / sqrt(1 + tau * tau)) AS eta",
        )
        .selectExpr(
            "* EXCEPT (tau, xi, eta)",
            sql_template.format(
                f"{FALSE_EASTING} + {_METRES_PER_RADIAN}D * (eta + {easting_series})"
            )
            + f" AS x{end}",
            sql_template.format(f"{_METRES_PER_RADIAN}D * (xi + {northing_series})")
            + f" AS y{end}",
        )
    )


def project(df: DataFrame, ends: tuple[str, ...] = ("",)) -> DataFrame:
    """Add `x, y`, the projection of `lon, lat` to metres in zone `utm`, or null for out-of-bounds points.

    For rows with several points, `ends` lists their column suffixes: `lon1` produces `x1`.
    """
    for suffix in ends:
        df = _with_utm_coordinates(
            df, suffix, f"if({_in_bounds_expr(suffix)}, {{}}, NULL)"
        )
    return df


def project_in_bounds(df: DataFrame, ends: tuple[str, ...] = ("",)) -> DataFrame:
    """Project coordinates like `project`, but drop rows with any out-of-bounds point."""
    df = df.filter(" AND ".join(map(_in_bounds_expr, ends)))
    for suffix in ends:
        # Making the result non-nullable prevents Catalyst from duplicating the series in null checks.
        df = _with_utm_coordinates(df, suffix, "coalesce({}, 0)")
    return df


def project_stops(stops: DataFrame) -> DataFrame:
    return project_in_bounds(
        stops.drop("utm").join(compute_city_zones(stops), "city_id")
    )


def project_stop_points(stops: DataFrame) -> DataFrame:
    return project_stops(stops).selectExpr("city_id", "id AS stop_id", "x", "y")


def project_segments(segments: DataFrame, stops: DataFrame) -> DataFrame:
    return project_in_bounds(
        segments.join(compute_city_zones(stops), "city_id"), ends=("1", "2")
    )


def require_projected(df: DataFrame) -> None:
    """Raise ValueError if `df` is not projected, since a 50-metre radius read as degrees would match everything."""
    missing = [
        column for column in ("city_id", "utm", "x", "y") if column not in df.columns
    ]
    if missing:
        raise ValueError(
            f"positions must be projected to metres first; columns {missing} are missing"
        )
