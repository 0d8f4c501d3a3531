"""Tests for building city and route dimensions from pages and snapshots. All test data is synthetic."""

import hashlib
import html
import re
from datetime import date

import pytest

from legwork import schemas
from legwork.operators import history
from legwork.plans import dimensions as queries
from legwork.sources import staged_csv
from tests.builders import DAY, make_df, make_response
from tests.support import collect_rows

CITY_LIST_TAG = '<div aria-label=" Список городов ">'


def city_id(name: str) -> int:
    return int.from_bytes(hashlib.sha256(name.encode()).digest()) % 10**8


def make_front_page(*slugs: str) -> str:
    return (
        CITY_LIST_TAG
        + "".join(f'<a class="item" href="/{slug}/">x</a>' for slug in slugs)
        + "</div>"
    )


def make_route_page(
    fetch_id: int, city: str, options: list[tuple], day: date = DAY
) -> dict:
    option_tags = "".join(
        f'<option value="{value}">{html.escape(text)}</option>'
        for value, text in options
    )
    return make_response(
        fetch_id, f'<select name="bus_id">{option_tags}</select>', city=city, day=day
    )


def make_snapshots_df(spark, files: dict[str, str]):
    return staged_csv.read_snapshots(
        make_df(spark, schemas.STAGED_FILES, list(files.items()))
    )


def strip_comments_and_scripts(body: str | None) -> str:
    return re.sub(r"(?s)<!--.*?-->|<script>.*?</script>", "", body or "")


def test_city_snapshot_matches_regex_reference(spark, data_dir, plain):
    latest_cities_by_portal = {}
    for page in plain.query(
        "SELECT * FROM city_pages ORDER BY fetched_at, fetch_id"
    ).to_pylist():
        if city_lists := strip_comments_and_scripts(page["body"]).split(
            '" Список городов "'
        )[1:]:
            links = re.findall(
                r"""<[aA] [^>]*(?i:class)=["']?(?:\w+ )?item\b[^>]*>""", city_lists[0]
            )
            latest_cities_by_portal[page["portal"]] = re.findall(
                r"""\s(?i:href)=["']/*(.*?)/*["']""", "".join(links)
            )
    expected = sorted(
        (portal, city_id(name), name)
        for portal, names in latest_cities_by_portal.items()
        for name in names
    )
    assert collect_rows(queries.snapshot_cities(spark, data_dir)) == expected


def test_route_snapshot_matches_regex_reference(spark, data_dir, plain):
    latest_routes_by_city = {}
    known_city_pages_sql = (
        "SELECT * FROM route_pages JOIN cities ON name = city WHERE day = '2024-03-06'"
    )
    for page in plain.query(
        f"{known_city_pages_sql} ORDER BY fetched_at, fetch_id"
    ).to_pylist():
        if menu := re.search(
            r'(?s)name="bus_id">(.*?)</select>',
            strip_comments_and_scripts(page["body"]),
        ):
            latest_routes_by_city[page["id"]] = re.findall(
                r"""(?is)\svalue=["']?([1-9]\d*)["']?>(.*?)</option>""", menu[1]
            )
    expected = [
        (int(value), html.unescape(text), city)
        for city, options in latest_routes_by_city.items()
        for value, text in options
    ]
    assert collect_rows(
        queries.snapshot_routes(spark, data_dir), "id", "name", "city_id"
    ) == sorted(expected)


def test_refreshed_dimensions_have_unique_keys_and_referential_integrity(
    spark, data_dir
):
    dimension_rows = queries.refresh_dimensions(spark, data_dir).collect()
    cities = {row.id: row.name for row in dimension_rows if row.table_name == "cities"}
    assert cities == dict(
        collect_rows(queries.snapshot_cities(spark, data_dir), "id", "name")
    )
    assert (
        len({(row.table_name, row.id) for row in dimension_rows})
        == len(dimension_rows)
        > len(cities)
    )
    assert {row.city_id for row in dimension_rows if row.table_name == "routes"} <= set(
        cities
    )


def test_route_history_closes_version_on_changed_missing_or_conflicting_rows(spark):
    snapshots = [
        "1,a\n2,a\n3,a",
        "1,a\n1,a\n2,b\n3,a\n3,b",
        "1,a\n2,a\n3,a",
        ",only a row without id",
        "1,a",
    ]
    files = {
        f"routes_2024_03_0{day}.csv": f"id,name\n{text}\n"
        for day, text in enumerate(snapshots, 1)
    }
    periods = collect_rows(
        history.build_route_history(make_snapshots_df(spark, files)),
        "id",
        "day(valid_from)",
        "day(valid_to)",
    )
    assert periods == [
        (1, 1, 4),
        (1, 5, None),
        (2, 1, 2),
        (2, 2, 3),
        (2, 3, 4),
        (3, 1, 2),
        (3, 3, 4),
    ]
