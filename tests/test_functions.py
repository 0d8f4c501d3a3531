import csv
import hashlib
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.functions import documents, geo, labels, times, values, wkt
from legwork.schemas import Field
from tests.builders import make_df


def evaluate(spark, expr: str, inputs, data_type: str = "string") -> list:
    """Evaluate a SQL expression for each input value, exposed as column `v`."""
    return [
        row[0]
        for row in make_df(spark, f"v {data_type}", [(value,) for value in inputs])
        .selectExpr(expr)
        .collect()
    ]


def assert_maps(spark, expr: str, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, expr, cases, data_type))) == cases


@pytest.mark.parametrize("digits", [1, 8, 18])
def test_hash_id_is_full_digest_modulo_power_of_ten(spark, digits):
    texts = ["omsk", "тверь", "nizhniy-novgorod", ""]
    expected = {
        text: int.from_bytes(hashlib.sha256(text.encode()).digest()) % 10**digits
        for text in texts
    }
    assert_maps(spark, labels.hash_id("v", digits), expected)


def test_route_type_follows_keyword_precedence(spark):
    latin_a = "Aвтобус 1"
    cases = {
        "ТРАМВАЙ 5": "tram",
        "Трамвай 2 (автобус)": "bus",
        "Трамвай / троллейбус": "trolley",
        latin_a: "other",
    }
    assert_maps(spark, labels.route_type("v"), cases)


def test_is_drivable_uses_case_sensitive_substring_match(spark):
    cases = {
        "primary_link": True,
        "temporary": True,
        "Residential": False,
        "motorway": False,
        None: False,
    }
    assert_maps(spark, labels.is_drivable("v"), cases)


def test_area_name_uppercases_only_first_character(spark):
    assert_maps(
        spark,
        labels.area_name("v"),
        {"novy-urengoy": "Novy-urengoy", "uLAN": "ULAN", "": ""},
    )


@pytest.mark.parametrize(
    "kind, fitting, unfit",
    [
        (
            "int",
            {"30": 30, "30.0": 30, "-1": -1, "007": 7},
            ["12.5", "2147483648", "err", " 1", "1\n", "1e3", None],
        ),
        ("bigint", {"9007199254740993.0": 2**53 + 1}, ["9223372036854775808"]),
        (
            "double",
            {"1.8e-05": 1.8e-5, "-60": -60.0, ".5": 0.5},
            ["48,5", "NaN", "Infinity", "1e999", "1d", "0x1p3"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 00:30:00.25": datetime(2024, 3, 10, 0, 30, 0, 250_000)},
            [
                "2024",
                "2024-02-30 08:00:00",
                "2024-03-04 24:00:00",
                "2024-03-04T08:00:00",
                "2024-03-04 08:00:00Z",
            ],
        ),
    ],
)
def test_parse_value_casts_valid_input_and_nulls_invalid_input(
    spark, kind, fitting, unfit
):
    assert_maps(
        spark, values.parse_value("v", Field("v", kind)), fitting | dict.fromkeys(unfit)
    )


def test_json_records_requires_well_formed_array(spark):
    # The invalid payloads are synthetic.
    invalid_payloads = [
        None,
        "",
        "[",
        "[{}",
        "[] x",
        "[]]",
        "[],[]",
        "[1,]",
        "{}",
        "null",
        "[{'a': 1}]",
        "[NaN]",
        "<html>",
    ]
    invalid_payloads += [
        "[],[]] <html>",
        "[],null]",
        '[],[{"a": "x"}]]',
        '[{"a": 1.}]',
        '[{"a": 01.5}]',
        "[{1.5: 2}]",
    ]
    cases = {
        " [ ] ": 0,
        '[{"a": 1}, {"a": 1, "a": 2}]': 2,
        '[{"a": 1}, 3, null, "x", [1]]': 5,
    }
    assert_maps(
        spark,
        f"array_size({documents.json_records('v', ['a'])})",
        cases | dict.fromkeys(invalid_payloads),
    )


def test_json_array_at_key_requires_well_formed_object(spark):
    # The invalid payloads are synthetic.
    invalid_payloads = [
        '{"e": {}}',
        '{"e": "[]"}',
        '{"e": []} x',
        '[{"e": []}]',
        '{"e": [1], "x":',
        '{"E": []}',
        None,
    ]
    invalid_payloads += ['{"e": []},{"e": []}] <html>', '{"e": []},null]']
    cases = {'{"e": []}': 0, '{"x": {"e": []}, "e": [{}, 2]}': 2}
    assert_maps(
        spark,
        f"array_size({documents.json_array_at_key('v', 'e')})",
        cases | dict.fromkeys(invalid_payloads),
    )


@settings(max_examples=25, deadline=None, database=None)
@given(
    table=st.lists(
        st.lists(st.text('ая ,"\\\r\n$1', max_size=6), min_size=2, max_size=5),
        max_size=8,
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_standard_writer_output(
    spark, table, line_end, quoting
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(table)
    expr = f"transform({documents.csv_records('v')}, record -> {documents.csv_fields('record')})"
    assert evaluate(spark, expr, [buffer.getvalue()]) == [table]


def test_csv_parsing_handles_unbalanced_quotes_and_large_fields(spark):
    expr = f"transform({documents.csv_records('v')}, record -> {documents.csv_fields('record')})"
    payloads = ['\ufeffa,12" disc\n\n\nb,"cut off', '"' + '""x' * 100_000 + '"']
    assert evaluate(spark, expr, payloads) == [
        [["a", '12" disc'], ["b", "cut off"]],
        [['"x' * 100_000]],
    ]


def test_is_linestring_requires_at_least_two_2d_vertices(spark):
    valid = [
        "LINESTRING (1 2,3 4)",
        " LINESTRING(  -1.5  2e1 , 3 .4 ) ",
        f"LINESTRING ({'1 2,' * 50_000}3 4)",
    ]
    invalid = [
        "LINESTRING ()",
        "LINESTRING (1 2)",
        "linestring (1 2,3 4)",
        "LINESTRING (1 2 3,4 5 6)",
        "POINT (1 2)",
    ]
    assert evaluate(spark, wkt.is_linestring("v"), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_format_linestring_avoids_scientific_notation(spark):
    line = [{"lon": 40.0, "lat": 0.0001}, {"lon": -0.00000001, "lat": -55.123456789}]
    formatted = evaluate(
        spark,
        wkt.format_linestring("v"),
        [line],
        "array<struct<lon: double, lat: double>>",
    )
    assert formatted == ["LINESTRING (40.0 0.0001,0.0 -55.1234568)"]


def test_haversine_distance_handles_antipodal_points(spark):
    distances = evaluate(
        spark,
        geo.haversine_distance("0", "v", "180", "-v"),
        [0.0, 33.3, None],
        "double",
    )
    assert distances == [pytest.approx(20_015_086.8, abs=0.5)] * 2 + [None]


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 0, 30, 15, 999_999)
    for expr, expected in {
        times.start_of_hour("v"): datetime(2024, 3, 10),
        times.utc_to_ntz(times.ntz_to_utc("v")): dst_gap_timestamp,
        times.seconds_between("TIMESTAMP_NTZ '2024-03-09 23:30:00'", "v"): 3615,
    }.items():
        assert_maps(spark, expr, {dst_gap_timestamp: expected}, "timestamp_ntz")
