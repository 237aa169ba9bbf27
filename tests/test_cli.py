"""CLI tests, including an end-to-end run from feed and region file to alerts. The feed and user are synthetic."""

import json

import pytest

from tests.support import (
    get_data_dir,
    day,
    make_feed_response,
    feature,
    make_address,
    format_box_ring,
    to_sorted_rows,
    table,
)
from tremorlake.cli import build_parser, main, discover_commands
from tremorlake.sources.stored import get_latest_commit_path


def run_cli(command: str, **options) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("name", discover_commands())
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert "--save" in capsys.readouterr().out


def test_named_query_accepts_parameters_as_options(spark, tmp_path):
    run_cli(
        "nearest-to-point",
        data_dir=get_data_dir("sf0.001"),
        lon=-31.1,
        lat=-0.2,
        k=3,
        save=tmp_path / "result",
    )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "nearness_rank"
    ) == [(1,), (2,), (3,)]


def test_end_to_end_from_feed_to_alert_delivery(spark, store, tmp_path):
    for n in range(20):
        quakes = [
            feature(f"q{n}-{hour}", n + hour / 24, (1, 1), mag=3.0) for hour in range(2)
        ]
        (tmp_path / f"{day(n)}.geojson").write_text(make_feed_response(*quakes))
    region_file, plate_file, hits_dir, landing_dir = (
        tmp_path / name for name in ("regions.csv", "plates.csv", "hits", "landing")
    )
    region_file.write_text(
        f'new_cluster_id,coordinates\n4,"{format_box_ring(0, 0, 2, 2)}"\n'
    )
    plate_file.write_text("plate,lat,lon\nA,0,0\nA,1,1\n")
    table(
        spark,
        "geocoder_hits",
        [{**make_address("Town"), "hit_rank": 0, "lon": 1.0, "lat": 1.5}],
    ).write.parquet(str(hits_dir))
    store.users.replace(
        table(spark, "app_users", [{"user_id": 1, **make_address("Town")}])
    )

    endpoint = tmp_path.as_uri() + "/{start}.geojson"
    run_cli("fetch", endpoint=endpoint, landing=landing_dir, as_of=day(12), days=12)
    run_cli("ingest", source=landing_dir, store=store.folder)
    run_cli("fetch", endpoint=endpoint, landing=landing_dir, as_of=day(20))
    run_cli("watch", source=landing_dir, store=store.folder)
    run_cli("refresh", region_file=region_file, store=store.folder, n_trials=2)
    run_cli(
        "alerts",
        region_file=region_file,
        geocoder_hits=hits_dir,
        store=store.folder,
        today=day(21),
    )
    run_cli(
        "map-layers", region_file=region_file, plate_file=plate_file, store=store.folder
    )

    alert = json.loads(
        spark.read.text(get_latest_commit_path(spark, store.path("alerts")))
        .first()
        .value
    )
    assert (
        alert["status"],
        alert["region_id"],
        alert["magnitude"],
        alert["quake_count"],
    ) == ("ok", 4, 3.0, 2)
    assert len(alert["events"]) == 40 and alert["events"][0]["id"] == "q19-1"
    assert spark.read.json(
        get_latest_commit_path(spark, store.path("heat_json"))
    ).count() == 2 * (10 + 7)
