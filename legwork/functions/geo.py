"""Spherical and planar distances, and square grid indexing."""

EARTH_RADIUS_METRES = 6_371_000


def haversine_distance(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the haversine distance in metres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_METRES} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def is_valid_coordinate(lon: str, lat: str) -> str:
    return f"({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90)"


def distance(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"sqrt(pow({x2} - {x1}, 2) + pow({y2} - {y1}, 2))"


def segment_frame() -> list[str]:
    """Return the centre, unit direction vector and half length of the segment `x1, y1, x2, y2`.

    This form makes distances cheap to compute, which matters in join conditions. All five columns
    are declared non-nullable; otherwise Catalyst would recompute the endpoints for each null check.
    """
    length = distance("x1", "y1", "x2", "y2")
    return [
        "(x1 + x2) * 0.5D AS centre_x",
        "(y1 + y2) * 0.5D AS centre_y",
        f"coalesce(try_divide(x2 - x1, {length}), 1) AS unit_x",
        f"coalesce(try_divide(y2 - y1, {length}), 0) AS unit_y",
        f"coalesce({length} / 2, 0) AS half_length",
    ]


_ALONG_TRACK_OFFSET = "((x - centre_x) * unit_x + (y - centre_y) * unit_y)"
_CROSS_TRACK_OFFSET = "((x - centre_x) * unit_y - (y - centre_y) * unit_x)"


def segment_distance() -> str:
    """Return the shortest distance from the point `x, y` to a `segment_frame`, which may have zero length."""
    return f"sqrt(pow(greatest(abs({_ALONG_TRACK_OFFSET}) - half_length, 0), 2) + pow({_CROSS_TRACK_OFFSET}, 2))"


def segment_fraction() -> str:
    """Project `x, y` onto a `segment_frame` and return its fractional position, clamped to [0, 1]."""
    return f"least(1, greatest(0, try_divide({_ALONG_TRACK_OFFSET} + half_length, 2 * half_length)))"


def cell_id(column: str, row: str) -> str:
    """Encode a grid cell as a single integer. Ids sort by column, then row."""
    return f"(({column}) * {2**32} + ({row}))"


def point_to_cell_id(x: str, y: str, cell_size: float | str) -> str:
    """Return the id of the grid cell containing a point, for square cells of side `cell_size`."""
    return cell_id(f"floor(({x}) / {cell_size})", f"floor(({y}) / {cell_size})")
