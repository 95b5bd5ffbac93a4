"""Helpers for the watchlist of states, agencies and topics that the jobs track."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower


def _select_terms(watchlist: DataFrame, kind: str) -> DataFrame:
    term = lower("term") if kind == "agency" else col("term")
    return watchlist.filter(col("kind") == kind).select(term.alias(kind))


def get_watchlist_terms(watchlist: DataFrame, kind: str) -> DataFrame:
    """Return the distinct terms of one kind, in a column named after it. Agency handles are lowercased."""
    return _select_terms(watchlist, kind).distinct()


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame, kind: str) -> DataFrame:
    """Keep rows where the column named by ``kind`` matches a watchlist term of that kind."""
    return df.join(_select_terms(watchlist, kind), kind, "left_semi")
