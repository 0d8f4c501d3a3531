"""Parse and format well-known text (WKT) linestrings: `LINESTRING (lon lat,lon lat)`."""

from legwork.functions.values import NUMBER

_VERTEX = rf"\s*{NUMBER}\s+{NUMBER}\s*"


def is_linestring(wkt: str) -> str:
    """Check whether `wkt` is a LINESTRING with at least two vertices."""
    return rf"({wkt} RLIKE r'^\s*LINESTRING\s*\({_VERTEX}(?:,{_VERTEX})++\)\s*\z')"


def parse_linestring_coordinates(wkt: str) -> str:
    """Parse a LINESTRING into a flat coordinate array: [lon, lat, lon, lat, ...]."""
    return f"CAST(regexp_extract_all({wkt}, r'{NUMBER}', 0) AS ARRAY<DOUBLE>)"


def first_lon(wkt: str) -> str:
    return f"try_cast(regexp_substr({wkt}, r'{NUMBER}') AS DOUBLE)"


def format_linestring(vertices: str) -> str:
    """Format an array of structs with `lon` and `lat` fields as a LINESTRING, rounded to seven decimal places."""
    lon, lat = (
        f"format_number(try_cast(v.{axis} AS DECIMAL(38, 7)), '0.0######')"
        for axis in ("lon", "lat")
    )
    return f"concat('LINESTRING (', array_join(transform({vertices}, v -> concat({lon}, ' ', {lat})), ','), ')')"
