import json

from signalmill.plans.alerts import alert_description_wrap, state_alert_fetch
from signalmill.plans.boundaries import county_boundary_refresh
from signalmill.plans.exposure import (
    assets_at_risk,
    county_exposure_summary,
    live_assets_at_risk,
    operator_exposure_summary,
    plant_alert_exposure,
    plant_alert_spells,
    plant_first_alerts,
)
from signalmill.plans.weather import nearest_forecast_approx, plant_forecast_lookup
from signalmill.sources.csv_files import read_csv
from signalmill.sources.services import build_live_service
from tests.shapefiles import dbf, inner_ring, outer_ring, shp
from tests.support import at_hour, collect_sorted_rows
from tests.weather_inputs import (
    add_two_counties,
    alert,
    feed,
    make_forecast_responses,
    plant,
)


def test_alert_fetch_classifies_request_outcomes(spark, tables):
    tables.add("watchlist", [(state, "state") for state in ("A", "B", "C", "D", "E")])
    feeds = [
        feed(1, alert(), state="A"),
        feed(2, alert(), state="A", status=500),
        (3, "B", at_hour(0), 200, "{}"),
    ]
    tables.add(
        "alert_feeds",
        [
            *feeds,
            feed(4, state="C"),
            feed(5, alert(), alert(severity="Extreme"), None, state="D"),
        ],
    )
    assert collect_sorted_rows(
        state_alert_fetch(spark, tables.path),
        "state",
        "feed_id",
        "outcome",
        "n_alerts",
        "n_severe",
    ) == [
        ("A", 2, "http_error", 0, 0),
        ("B", 3, "bad_body", 0, 0),
        ("C", 4, "ok", 0, 0),
        ("D", 5, "ok", 3, 1),
        ("E", None, "no_reply", 0, 0),
    ]


def test_exposure_keeps_first_immediate_alert_per_plant(spark, tables):
    earlier_feed = feed(
        1, alert("001001", urgency="Expected"), alert("001002", urgency="Expected")
    )
    later_feed = feed(
        2, alert("1001"), alert("001002", event="Flood"), alert("1002", event="Hail")
    )
    add_two_counties(tables).add("alert_feeds", [earlier_feed, later_feed])
    tables.add(
        "map_features",
        [
            plant(1, 1, 1),
            plant(2, 2, 1),
            plant(3, 3, 1, name="Mill"),
            plant(3, 3, 1, name="Mill"),
        ],
    )
    # The storm alert in county 1 duplicates an earlier non-immediate alert, so plant 1 is excluded.
    exposure_df = plant_alert_exposure(spark, tables.path)
    assert collect_sorted_rows(
        exposure_df, "osmid", "county_id", "feed_id", "pos", "name", "event"
    ) == [
        (2, 2, 2, 1, "NA", "Flood"),
        (3, 2, 2, 1, "Mill", "Flood"),
    ]


def test_forecast_lookup_does_not_fall_back_on_malformed_response(spark, tables):
    responses = make_forecast_responses(1, "1.13,-1.13", (0, 0, 1, 1), "Rain")
    responses += make_forecast_responses(2, "0.00,2.00", (0, 0, 1, 1), "Sun")
    newer_responses = [
        (10, responses[1][1], at_hour(1), 503, None),
        (11, responses[3][1], at_hour(1), 200, responses[3][4][:-1]),
    ]
    tables.add("weather_replies", responses + newer_responses)
    tables.add(
        "map_features", [plant(1, -1.125, 1.125), plant(2, 2, 0), plant(3, 9, 9)]
    )
    outcomes = collect_sorted_rows(
        plant_forecast_lookup(spark, tables.path), "osmid", "outcome"
    )
    assert outcomes == [(1, "ok"), (2, "no_forecast"), (3, "no_point")]


def test_assets_at_risk_end_to_end_with_live_service(spark, tables, out_dir):
    responses = make_forecast_responses(1, "1.00,0.50", (0, 0, 1, 2), "Rain")
    responses += make_forecast_responses(2, "1.00,3.50", (3, 0, 4, 2), None)
    body_by_url = {url: body for _, url, _, _, body in responses}
    service = build_live_service(
        lambda url: (200, body_by_url[url]) if url in body_by_url else (404, ""),
        connections=2,
    )
    feeds = [
        feed(1, alert("1001", "1002", "9999", description="word " * 150)),
        feed(2, alert("1001"), status=503),
    ]
    add_two_counties(tables).add("alert_feeds", feeds)
    tables.add(
        "map_features",
        [plant(1, 0.5, 1), plant(2, 2, 1), plant(3, 3.5, 1), plant(4, 9, 9)],
    )

    for _ in range(2):
        at_risk_df = assets_at_risk(spark, tables.path, out_dir, service)
    assert collect_sorted_rows(
        at_risk_df, "osmid", "county_id", "detailed_forecast", "distance"
    ) == [
        (1, 1, "Rain", 0),
        (2, 1, None, 1),
        (2, 1, "Rain", 1),
        (3, 2, None, 0),
    ]
    expected_counts = {
        "severe_alerts": 1,
        "failed_feeds": 1,
        "affected_counties": 2,
        "alert_counties": 3,
        "affected_plants": 3,
        "failed_lookups": 1,
        "forecasts": 2,
        "assets_at_risk": 4,
    }
    assert {
        name: read_csv(spark, f"{out_dir}/{name}").count() for name in expected_counts
    } == expected_counts
    wkt, description = collect_sorted_rows(
        read_csv(spark, f"{out_dir}/assets_at_risk"), "wkt", "descr"
    )[0]
    assert (wkt, [len(line) for line in description.split("\n")]) == (
        "POINT (0.5 1.0)",
        [499, 249],
    )


def test_first_alerts_and_exposure_summaries(spark, tables):
    alerts = [
        alert("1001", id="a", urgency="Expected"),
        alert("1002", "001002", id="b", event="Flood"),
    ]
    add_two_counties(tables).add("alert_feeds", [feed(1, *alerts), feed(2, *alerts)])
    plant_tags = {"operator": "Grid", "plant:source": "wind"}
    tables.add(
        "map_features",
        [plant(1, 1, 1, **plant_tags), plant(3, 9, 9)]
        + [plant(2, 2, 1, **plant_tags)] * 2,
    )
    assert collect_sorted_rows(
        plant_first_alerts(spark, tables.path),
        "osmid",
        "county_id",
        "feed_id",
        "event",
        "urgency",
    ) == [
        (1, 1, 1, "Storm", "Expected"),
        (2, 1, 1, "Storm", "Expected"),
    ]
    operator_summary = collect_sorted_rows(
        operator_exposure_summary(spark, tables.path)
    )
    assert operator_summary == [
        ("Grid", "wind", 2, 1, 1, 0.5),
        ("NA", "NA", 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(county_exposure_summary(spark, tables.path)) == [
        (1, "01001", 1, 0, 2),
        (2, "1002", 1, 1, 1),
    ]


def test_descriptions_wrap_at_word_boundaries(spark, tables):
    add_two_counties(tables).add(
        "alert_feeds", [feed(1, alert(description="word " * 101), alert())]
    )
    wrapped_rows = collect_sorted_rows(alert_description_wrap(spark, tables.path))
    assert wrapped_rows == [(1, 0, "word " * 99 + "word\nword", 2), (1, 1, None, None)]


def test_approximate_nearest_forecast_returns_one_cell_per_feature(spark, tables):
    responses = make_forecast_responses(
        1, "0,0", (0, 0, 1, 1), "Rain"
    ) + make_forecast_responses(2, "0,9", (9, 0, 10, 1), "Sun")
    tables.add("weather_replies", responses).add(
        "map_features", [plant(1, 0.5, 0.5), plant(2, 13, 5), plant(2, 13, 5)]
    )
    nearest_cells = collect_sorted_rows(
        nearest_forecast_approx(spark, tables.path), "osmid", "forecast_url", "distance"
    )
    assert nearest_cells == [(1, responses[1][1], 0), (2, responses[3][1], 5)]


def test_alert_intervals_use_latest_version_of_each_alert(spark, tables):
    def make_timed_alert(alert_id, start, end, *codes, **fields):
        return alert(
            *codes,
            id=alert_id,
            sent=at_hour(start).isoformat(),
            ends=at_hour(end).isoformat(),
            **fields,
        )

    earlier_alerts = [
        make_timed_alert("a", 0, 2, "1001", "1002"),
        make_timed_alert("b", 2, 3.5, "1002"),
        make_timed_alert("c", 3, 9, "1002"),
    ]
    earlier_alerts += [make_timed_alert("d", 7, 7, "1002")]
    later_alerts = [
        make_timed_alert("c", 3, 9, "1002", severity="Minor"),
        make_timed_alert("e", 0, 8, "1001", onset=at_hour(6).isoformat()),
    ]
    add_two_counties(tables).add(
        "alert_feeds", [feed(2, *earlier_alerts), feed(1, *later_alerts, hour=1)]
    )
    tables.add(
        "map_features", [plant(1, 2, 1, name="Border"), plant(2, 3, 1), plant(3, 9, 9)]
    )
    assert collect_sorted_rows(plant_alert_spells(spark, tables.path)) == [
        ("node", 1, at_hour(0), at_hour(3.5), 3.5, 2, "Border"),
        ("node", 1, at_hour(6), at_hour(8), 2, 1, "Border"),
        ("node", 2, at_hour(0), at_hour(3.5), 3.5, 2, "NA"),
    ]


def add_editions(tables):
    """Add boundary shapefile editions. The latest valid one moves county 1002 east and adds county 1003."""

    def make_edition_files(stem, crs, fips_codes, *shapes):
        contents = (
            shp(*shapes),
            dbf({"FIPS": 5}, *((code,) for code in fips_codes)),
            f'GEOGCS["{crs}"]'.encode(),
        )
        return [
            (f"{stem}.{extension}", content)
            for extension, content in zip(("shp", "dbf", "prj"), contents)
        ]

    moved_rings = [outer_ring(4, 0, 8, 2), inner_ring(6, 0.5, 7, 1.5)]
    new_rings = [outer_ring(0, 5, 1, 6)]
    files = make_edition_files(
        "a", "GCS_WGS_1984", ["1002"], [outer_ring(2, 0, 3, 2)]
    ) + make_edition_files("c", "Unknown", ["1002"], new_rings)
    files += make_edition_files(
        "b",
        "GCS_WGS_1984",
        ["01003", "", "01002", "01001"],
        new_rings,
        new_rings,
        moved_rings,
        [],
    )
    return add_two_counties(tables).add(
        "boundary_files", [*files, ("d.shp", b"cut off on purpose")]
    )


def test_boundary_refresh_upserts_counties_from_latest_valid_edition(
    spark, tables, out_dir
):
    assert collect_sorted_rows(
        county_boundary_refresh(spark, add_editions(tables).path, out_dir)
    ) == [
        (1, "1001", "XA", "West", None, None, 4, 0, 0, 2, 2),
        (3, "1003", None, None, "b", 1, 1, 0, 5, 1, 6),
        (4, "1002", None, None, "b", 3, 7, 4, 0, 8, 2),
    ]
    unusable_records = collect_sorted_rows(
        read_csv(spark, f"{out_dir}/unusable_records"), "stem", "record_no", "problem"
    )
    assert unusable_records == [
        ("b", 2, "no_code"),
        ("b", 4, "no_shape"),
        ("c", 1, "unsupported_system"),
    ]
    assert collect_sorted_rows(read_csv(spark, f"{out_dir}/rejected_sets"), "stem") == [
        ("d",)
    ]


def test_asset_notices_use_fetched_alerts_and_refreshed_boundaries(
    spark, tables, out_dir
):
    feeds = [
        feed(1, alert("1001")),
        feed(2, alert("1002"), hour=1),
        feed(3, alert("1003"), state="XB"),
    ]
    add_editions(tables).add(
        "alert_feeds", [*feeds, feed(4, alert("1003"), state="XB", status=500, hour=1)]
    )
    tables.add("watchlist", [("XB", "state")])
    tables.add(
        "weather_replies", make_forecast_responses(1, "1.00,5.00", (4, 0, 6, 2), "Rain")
    )
    tables.add(
        "map_features",
        [
            plant(1, 1, 1),
            plant(2, 3, 1),
            plant(3, 5, 1),
            plant(4, 6.5, 1),
            plant(5, 0.5, 5.5),
        ],
    )
    at_risk_df = live_assets_at_risk(spark, tables.path, out_dir)
    assert collect_sorted_rows(
        at_risk_df, "osmid", "county_id", "fips", "stem", "state", "feed_id"
    ) == [(3, 4, "1002", "b", "XA", 2)]
    assert collect_sorted_rows(
        read_csv(spark, f"{out_dir}/failed_feeds"), "state", "outcome"
    ) == [("XB", "http_error")]
    [(payload,)] = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/asset_notices"), "payload"
    )
    assert json.loads(payload) == {"asset_name": "NA", "detailed_forecast": "Rain"}
