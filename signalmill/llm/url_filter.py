"""Allow or block pages by URL, applying explicit rules first and falling back to a trained model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from signalmill.llm.text import lower_ascii
from signalmill.operators.columns import temp_column_name, with_struct_fields
from signalmill.workspace import materialize_compacted

NGRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def split_url(url: Column | str) -> Column:
    """Extract the ``host`` after the first ``://``, with A-Z lowercased, and the ``path`` without query or fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return struct(lower_ascii(host).alias("host"), path.alias("path"))


def _with_features(df: DataFrame, output_col: str, n_buckets: int) -> DataFrame:
    """Hash the character n-grams of ``host`` and ``path`` into one binary feature vector.

    Punctuation is normalized to ``/`` and digits to ``0``, so a word matches regardless of its delimiters.
    """

    def extract_ngrams(col_name: str, size: int) -> Column:
        padded = concat(lit("/"), lower(col_name), lit("/"))
        normalized = regexp_replace(
            regexp_replace(padded, r"\p{Punct}+", "/"), "[0-9]", "0"
        )
        ngrams = regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return transform(ngrams, lambda ngram: concat(lit(col_name[0]), ngram))

    terms_col = temp_column_name()
    all_ngrams = concat(
        *(
            extract_ngrams(col_name, size)
            for col_name in ("host", "path")
            for size in NGRAM_SIZES
        )
    )
    hashing_tf = HashingTF(
        numFeatures=n_buckets, binary=True, inputCol=terms_col, outputCol=output_col
    )
    return hashing_tf.transform(df.withColumn(terms_col, all_ngrams)).drop(terms_col)


@dataclass(frozen=True)
class UrlModel:
    regression: LogisticRegressionModel | None

    def score(self, pages: DataFrame, url_col: str = "url") -> DataFrame:
        """Add ``host``, ``path`` and ``score``, the probability that the URL should be blocked."""
        pages = with_struct_fields(pages, split_url(url_col))
        if self.regression is None:
            return pages.withColumn("score", lit(0.0))
        features_col = self.regression.getFeaturesCol()
        probability_col = self.regression.getProbabilityCol()
        scored = self.regression.transform(
            _with_features(pages, features_col, self.regression.numFeatures)
        )
        return scored.withColumn("score", vector_to_array(probability_col)[1]).drop(
            features_col, probability_col
        )


def fit_url_model(
    examples: DataFrame,
    url_col: str = "url",
    label_col: str = "label",
    n_buckets: int = 2**16,
    penalty: float = 0.003,
) -> UrlModel:
    """Fit a logistic regression on all rows of a labelled table, where a label of 1 or true means block.

    Unlabelled rows are skipped and duplicates are retained. If there are no examples, every score is 0.
    """
    labelled = examples.select(
        split_url(url_col).alias("parts"), col(label_col).cast("double").alias("label")
    )
    features_col = temp_column_name()
    labelled = _with_features(
        labelled.filter("label IN (0, 1)").select("parts.*", "label"),
        features_col,
        n_buckets,
    )
    labelled = materialize_compacted(labelled.select(features_col, "label"))
    if labelled.isEmpty():
        return UrlModel(None)
    regression = LogisticRegression(
        featuresCol=features_col,
        probabilityCol=temp_column_name(),
        rawPredictionCol="",
        predictionCol="",
        regParam=penalty,
        standardization=False,
        tol=1e-4,
    )
    return UrlModel(regression.fit(labelled))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``score``, ``rule`` and ``verdict`` to every row, without a shuffle.

    The longest matching rule takes precedence, with ties resolved to the first. If no rule matches, ``rule`` is null
    and the URL is blocked when its score is at least ``threshold``. Null, empty or malformed URLs get an empty host
    and path and also fall back to the model. Duplicate rows get the same verdict.
    """
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    decision = coalesce(*rule_matches, array(lit(None).cast("string"), model_verdict))
    return model.score(pages, url_col).withColumns(
        {"rule": decision[0], "verdict": decision[1]}
    )
