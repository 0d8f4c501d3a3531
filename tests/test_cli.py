import pytest

from legwork.cli import main
from legwork.sources.timetable_feed import TimetableFeed
from tests.support import DuckDbReference, assert_same_rows


def test_cli_runs_jobs(spark, tiny_dir, tmp_path, warehouse):
    path_args = ["--source", tiny_dir, "--warehouse", warehouse.folder]
    main(["bootstrap", *path_args])
    main(["detect-legs", *path_args, "--days", "2024-03-01", "--radius", "50"])
    main(["stream-positions", *path_args, "--progress", str(tmp_path / "progress")])
    reference = DuckDbReference(tiny_dir)
    expected_legs = reference.query(
        "FROM legs WHERE day = '2024-03-01'", legs=reference.result("detect_legs")
    )
    assert_same_rows(warehouse.legs.read(), expected_legs)
    positions_df = spark.read.parquet(
        f"{warehouse.folder}/latest_positions.parquet"
    ).drop("bucket")
    assert_same_rows(positions_df, reference.result("stream_latest_positions"))

    main(
        [
            "query",
            "orphan_routes",
            "--data-dir",
            warehouse.folder,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")), reference.result("orphan_routes")
    )


def test_cli_exports_timetable(spark, tiny_dir, tiny_plain, tmp_path):
    main(["export-timetable", "--source", tiny_dir, "--feed", str(tmp_path)])
    assert_same_rows(
        TimetableFeed(spark, str(tmp_path)).stop_times(),
        tiny_plain.result("export_timetable"),
    )


def test_cli_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "daily-ingest",
                "--source",
                "a",
                "--staging",
                "b",
                "--warehouse",
                "c",
                "--today",
                "2024-03-07",
            ]
        )
    assert "--watch-list" in capsys.readouterr().err
