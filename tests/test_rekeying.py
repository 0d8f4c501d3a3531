"""Replacing the cities table must not orphan any route, stop or road, even if the run is interrupted."""

import pytest
from pyspark.sql import functions as F

from legwork import schemas
from legwork.plans import dimensions as queries
from legwork.sources.warehouse import Warehouse
from tests.builders import (
    overwrite_table,
    make_df,
    make_response,
    make_road,
    make_route,
    stop,
)
from tests.support import assert_same_rows, collect_rows, stopping_after
from tests.test_dimensions import city_id, make_front_page

OMSK, TVER = city_id("omsk"), city_id("tver")
TABLES = ("cities", "routes", "stops", "roads")


@pytest.fixture
def filled(spark, source, warehouse) -> Warehouse:
    """Populate the warehouse with rows keyed by old city ids.

    Omsk's new id is Tver's old id, so rekeying a row twice would assign it to the wrong city. City 9 never existed.
    """
    overwrite_table(
        source.city_pages,
        [make_response(1, make_front_page("omsk", "tver", "ufa", "gone"), portal="p")],
    )
    old_ids = [1, OMSK, 3, 9]
    overwrite_table(warehouse.cities, [(1, "omsk"), (OMSK, "tver"), (3, "Gone")])
    overwrite_table(
        warehouse.routes,
        [make_route(route_id, old_id) for route_id, old_id in enumerate(old_ids)],
    )
    overwrite_table(
        warehouse.roads,
        [
            make_road(road_id, (0, 0), (9, 9), city_id=old_id)
            for road_id, old_id in enumerate(old_ids)
        ],
    )
    stops_df = make_df(
        spark,
        schemas.STOPS_SCHEMA,
        [stop(stop_id, 0, city_id=old_id) for stop_id, old_id in enumerate(old_ids)],
    )
    warehouse.save("stops", stops_df.withColumn("utm", F.lit(32639)))
    return warehouse


def collect_warehouse_rows(warehouse: Warehouse) -> dict[str, list]:
    rows_by_table = {
        name: collect_rows(getattr(warehouse, name).read_as_stored()) for name in TABLES
    }
    return rows_by_table | {
        f"lost {name}": collect_rows(warehouse.quarantined(f"{name}_without_city"))
        for name in TABLES[1:]
    }


def assert_rekeyed(
    warehouse: Warehouse, table_names: tuple[str, ...] = TABLES[1:]
) -> None:
    assert {(OMSK, "omsk"), (TVER, "tver")} < set(collect_rows(warehouse.cities.read()))
    for name in table_names:
        assert collect_rows(getattr(warehouse, name).read(), "id", "city_id") == [
            (0, OMSK),
            (1, TVER),
        ]
        quarantined_rows = collect_rows(
            warehouse.quarantined(f"{name}_without_city"), "id", "city_id", "reason"
        )
        assert quarantined_rows == [
            (2, 3, "city no longer listed"),
            (3, 9, "unknown city"),
        ]


def test_replace_is_rejected_while_interrupted_replace_awaits_recovery(
    spark, warehouse, monkeypatch
):
    with stopping_after(monkeypatch, "warehouse/numbers.parquet", torn=True):
        warehouse.replace_together({"numbers": spark.range(3)})
    with pytest.raises(ValueError, match="cut off"):
        warehouse.replace_together({"numbers": spark.range(5)})
    warehouse.recover()
    assert warehouse.table("numbers", "id bigint").read().count() == 3


def test_rekey_cities_matches_lookup_by_name(spark, data_dir, plain):
    expected = plain.query(
        """
        WITH given AS (
            SELECT 'routes' AS table_name, city_id, id FROM routes
            UNION ALL SELECT 'stops', city_id, id FROM stops UNION ALL SELECT 'roads', city_id, id FROM roads
        )
        SELECT table_name, given.city_id AS old_city_id, given.id,
               if(cities.id IS NULL, 'orphan', if(new_id IS NULL, 'unlisted', 'linked')) AS status, new_id AS city_id
        FROM given LEFT JOIN cities ON cities.id = given.city_id
        LEFT JOIN (SELECT name, min(id) AS new_id FROM refreshed WHERE table_name = 'cities' GROUP BY ALL) USING (name)
        """,
        refreshed=queries.refresh_dimensions(spark, data_dir).toArrow(),
    )
    assert_same_rows(queries.rekey_cities(spark, data_dir), expected)
