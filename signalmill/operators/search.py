"""Match texts against many search queries without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from signalmill.functions.text import normalize_words
from signalmill.operators.columns import with_column_evaluated_once
from signalmill.operators.joins import broadcast_if_small


def match_searches(
    df: DataFrame,
    text_col: str,
    queries: DataFrame,
    query_col: str,
    as_phrase: bool = False,
) -> DataFrame:
    """Join each row to the queries whose words all occur in its ``text_col``. ``df`` may be a streaming DataFrame.

    Matching is whole-word and case-insensitive. Words may occur in any order unless ``as_phrase`` requires the exact
    phrase. A query's longest word is its join key, so only texts containing that word are checked for the others.
    """
    longest_word = "array_max(transform(split(_wanted, ' '), word -> struct(length(word), word))).word"
    normalized_queries = (
        broadcast_if_small(queries)
        .withColumn("_wanted", normalize_words(query_col))
        .filter("_wanted != ''")
    )
    keyed_queries = normalized_queries.withColumn("_word", expr(longest_word))
    words = df.withColumn(
        "_words", concat(lit(" "), normalize_words(text_col), lit(" "))
    ).withColumn("_word", expr("explode(array_distinct(split(_words, ' ')))"))
    required_terms = "array(_wanted)" if as_phrase else "split(_wanted, ' ')"
    candidates = words.join(keyed_queries, "_word")
    is_match = expr(
        f"forall({required_terms}, part -> contains(_words, ' ' || part || ' '))"
    )
    return (
        with_column_evaluated_once(candidates, "_found", is_match)
        .filter("_found")
        .select(*df.columns, *queries.columns)
    )
