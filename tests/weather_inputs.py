"""Builders for synthetic alerts, power plants and forecast responses."""

import json

from tests.shapes import box, point, rectangle
from tests.support import TableFolder, at_hour


def alert(*geocodes, **fields) -> dict:
    defaults = {
        "severity": "Severe",
        "urgency": "Immediate",
        "event": "Storm",
        "areaDesc": "Here",
    }
    return {"properties": {**defaults, "geocode": {"SAME": list(geocodes)}, **fields}}


def feed(
    feed_id: int, *alerts: dict, state: str = "XA", status: int = 200, hour: int = 0
) -> tuple:
    return feed_id, state, at_hour(hour), status, json.dumps({"features": alerts})


def plant(osmid: int, x: float, y: float, **tags: str) -> tuple:
    return osmid, "node", point((x, y)), list({"power": "plant", **tags}.items())


def make_forecast_responses(
    gridpoint_id: int, coordinates: str, bounds: tuple, text: str | None
) -> list[tuple]:
    forecast_url = f"https://wx.example/gridpoints/XA/{gridpoint_id}/forecast"
    ring = rectangle(*bounds)
    forecast = {
        "geometry": {"coordinates": [[*ring, ring[0]]]},
        "properties": {"periods": [{"detailedForecast": text}]},
    }
    points_body = json.dumps({"properties": {"forecast": forecast_url}})
    return [
        (
            2 * gridpoint_id,
            f"https://wx.example/points/{coordinates}",
            at_hour(0),
            200,
            points_body,
        ),
        (2 * gridpoint_id + 1, forecast_url, at_hour(0), 200, json.dumps(forecast)),
    ]


def add_two_counties(tables: TableFolder) -> TableFolder:
    """Add adjacent counties 1001 and 1002 and put their state on the watchlist."""
    counties = [
        (1, "01001", "XA", "West", box(0, 0, 2, 2)),
        (2, "1002", "XA", "East", box(2, 0, 4, 2)),
    ]
    return tables.add("counties", counties).add(
        "watchlist", [("XA", "state"), ("XA", "state")]
    )
