"""DuckDB reference query for the output of the readings stream after all input is processed."""

from signalmill.plans.readings_sql import READINGS

STREAM_HOURLY_UPSERT = f"WITH {READINGS} SELECT * FROM winners"
