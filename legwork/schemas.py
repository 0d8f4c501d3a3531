"""Table schemas and the column constraints that the warehouse enforces."""

from collections.abc import Iterable
from dataclasses import dataclass

MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `pattern` restricts the text its type would accept to one regex capture group."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    pattern: str | None = None


def names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


def to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


CITY_FIELDS = (
    Field("id", "bigint", required=True),
    Field("name", "string", required=True, max_length=MAX_TEXT_LENGTH),
)

ROUTE_FIELDS = (
    Field("id", "bigint", required=True),
    Field("name", "string", required=True, max_length=MAX_TEXT_LENGTH),
    Field("type", "string", max_length=MAX_TEXT_LENGTH),
    Field("city_id", "bigint", required=True),
)

# In the source feed, `uniqueid` is the tracker id, `bus_id` the route id, `gosnum` the licence plate,
# `bortnum` the fleet number and `probeg` the odometer reading.
PING_FIELDS = (
    Field("uniqueid", "string", required=True, max_length=8),
    Field("timestamp", "timestamp_ntz", required=True),
    Field("bus_id", "bigint", required=True),
    Field("heading", "int"),
    Field("speed", "int"),
    Field("lon", "double", required=True),
    Field("lat", "double", required=True),
    Field("direction", "int"),
    Field("gosnum", "string", max_length=MAX_TEXT_LENGTH),
    Field("bortnum", "string", max_length=MAX_TEXT_LENGTH),
    Field("probeg", "int"),
    Field("upload_date", "timestamp_ntz", required=True),
)

PING_COLUMNS = names(PING_FIELDS)

BATCH_KEY = ["city", "route_id", "day"]
VEHICLE_DAY_KEY = ["city_id", "day", "uniqueid"]
LEG_KEY = [*VEHICLE_DAY_KEY, "track", "bus_id"]
PATH_KEY = ["city_id", "id_from", "id_to"]

CITIES_SCHEMA = to_ddl(CITY_FIELDS)
ROUTES_SCHEMA = to_ddl(ROUTE_FIELDS)
PINGS_SCHEMA = to_ddl(PING_FIELDS)
TELEMETRY_SCHEMA = f"{PINGS_SCHEMA}, day date"
WATCH_LIST_SCHEMA = "city string"
STOPS_SCHEMA = "id bigint, lat double, lon double, name string, city_id bigint"
# `first_segment` is only needed for clipped roads, which may have multiple parts.
ROADS_SCHEMA = "id bigint, name string, highway string, wkt string, city_id bigint, first_segment int"
LEGS_SCHEMA = (
    "city_id bigint, day date, uniqueid string, track bigint, bus_id bigint, speed_mean double, "
    "speed_median double, timestamp_min timestamp_ntz, timestamp_max timestamp_ntz, "
    "id_from bigint, id_to bigint, time_travelled bigint"
)
_PLATE_TYPE = "struct<seen: timestamp_ntz, text: string>"
VEHICLES_SCHEMA = (
    "uniqueid string, first_seen timestamp_ntz, last_seen timestamp_ntz, bus_id bigint, "
    f"gosnum {_PLATE_TYPE}, bortnum {_PLATE_TYPE}, is_new boolean"
)

_RESPONSE_SCHEMA = "body string, fetched_at timestamp_ntz"
CITY_PAGES = f"fetch_id bigint, portal string, {_RESPONSE_SCHEMA}"
ROUTE_PAGES = f"fetch_id bigint, city string, day date, {_RESPONSE_SCHEMA}"
PING_RESPONSES = (
    f"fetch_id bigint, city string, route_id bigint, day date, {_RESPONSE_SCHEMA}"
)
MAP_RESPONSES = f"fetch_id bigint, area string, kind string, {_RESPONSE_SCHEMA}"
STAGED_FILES = "file_path string, body string"
