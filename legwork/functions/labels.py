"""Ids, categories and file names derived from names and dates."""

from legwork.functions.values import sql_string_literal

# Maps keywords in a route name to vehicle types. The first matching entry takes precedence.
ROUTE_TYPES = {"автобус": "bus", "троллейбус": "trolley", "трамвай": "tram"}

# Substrings of the road classes that buses can use; "ary" matches primary, secondary and tertiary.
DRIVABLE_CLASSES = ("ary", "trunk", "residential", "living_street")

CITY_ID_DIGITS = 8
DATE_LABEL = r"\d{4}_\d\d_\d\d"


def hash_id(text: str, digits: int = CITY_ID_DIGITS) -> str:
    """Return the SHA-256 of `text` as an integer, modulo `10 ** digits`.

    No Spark numeric type holds 256 bits, so the remainder is accumulated over the digest's eight 32-bit words.
    """
    if not 1 <= digits <= 18:
        raise ValueError("a 64-bit id has 1 to 18 digits")
    remainder = f"(CAST(rest AS DECIMAL(19)) * {2**32} + CAST(conv(word, 16, 10) AS BIGINT)) % {10**digits}"
    words = f"regexp_extract_all(sha2({text}, 256), '.{{8}}', 0)"
    return f"aggregate({words}, 0L, (rest, word) -> CAST({remainder} AS BIGINT))"


def route_type(name: str) -> str:
    cases = (
        f"WHEN contains(lower({name}), {sql_string_literal(keyword)}) THEN {sql_string_literal(vehicle_type)}"
        for keyword, vehicle_type in ROUTE_TYPES.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'other' END"


def is_drivable(highway: str) -> str:
    conditions = (
        f"contains({highway}, {sql_string_literal(substring)})"
        for substring in DRIVABLE_CLASSES
    )
    return f"coalesce({' OR '.join(conditions)}, false)"


def area_name(slug: str) -> str:
    """Convert a city slug to the map service's area name by uppercasing only its first character."""
    return f"concat(upper(substr({slug}, 1, 1)), substr({slug}, 2))"


def date_label(day: str) -> str:
    return f"replace(CAST({day} AS STRING), '-', '_')"


def parse_date_label(label: str) -> str:
    """Parse a `date_label` into a date, or null if it is invalid."""
    return f"try_cast(replace({label}, '_', '-') AS DATE)"


def batch_folder(day: str) -> str:
    return f"concat('telemetry_', {date_label(day)})"


def batch_file(city: str, route_id: str, day: str) -> str:
    return f"concat({city}, '_', {route_id}, '_', {date_label(day)}, '.csv')"


def batch_path(city: str, route_id: str, day: str) -> str:
    """Return the path of the ping file for one route and day, relative to the staging area."""
    return f"concat({batch_folder(day)}, '/', {batch_file(city, route_id, day)})"
