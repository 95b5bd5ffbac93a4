"""Fetch web service responses with one request per distinct URL.

A *service* maps a DataFrame of distinct ``url`` values to ``(url, reply_id, status, body)``, one row per URL,
with nulls if there was no response. Jobs run the same way against recorded responses and a live endpoint.
"""

import logging
from collections.abc import Callable
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when, xxhash64

from signalmill.operators.python_rows import flat_map_rows
from signalmill.operators.ranking import first_per_key
from signalmill.workspace import materialize

HTTP_OK = 200

Service = Callable[[DataFrame], DataFrame]
Fetcher = Callable[[str], tuple[int, str]]


def fetch_distinct_urls(requests: DataFrame, url: str, service: Service) -> DataFrame:
    """Fetch each distinct URL in column ``url``, materializing the responses to avoid repeat requests."""
    return materialize(
        service(requests.select(col(url).alias("url")).dropna().distinct())
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest recorded response for each URL."""
    latest = first_per_key(responses, ["url"], [desc("fetched_at"), desc("reply_id")])
    return latest.select("url", "reply_id", "status", "body")


def build_replay_service(responses: DataFrame) -> Service:
    """Build a service that replays each URL's latest ``(url, reply_id, fetched_at, status, body)`` record."""
    return lambda urls: urls.join(get_latest_responses(responses), "url", "left")


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """Send a GET request and return the status and body. URLs may come from responses, so allow only HTTP(S)."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def build_live_service(fetch: Fetcher = http_get, connections: int = 16) -> Service:
    """Build a service that calls ``fetch`` in ``connections`` parallel tasks, continuing past failed requests."""

    def try_fetch(url: str) -> list[tuple]:
        try:
            return [fetch(url)]
        except (OSError, ValueError, HTTPException) as error:
            logging.getLogger(__name__).warning("no reply from %s: %s", url, error)
            return [(None, None)]

    def service(urls: DataFrame) -> DataFrame:
        requests = urls.repartition(connections, "url").withColumn("target", col("url"))
        responses = flat_map_rows(
            requests, try_fetch, ["target"], "status int, body string"
        )
        reply_id = when(col("status").isNotNull(), xxhash64("url", "status", "body"))
        return responses.select("url", reply_id.alias("reply_id"), "status", "body")

    return service
