"""Mix sources to target weights by hash-based sampling, using only DataFrame operations and no document sort.

Each source meets its target with full epochs plus one partial epoch. The partial epoch samples documents whose id
hash is below a threshold, found from histograms of size per hash bucket. For a fixed seed, samples are nested: the
sample for a larger target is a superset of the sample for a smaller one.

Per-source data stays in DataFrames, so the number of sources is unbounded. Null is treated as a separate source,
and null or negative sizes count as 0. Rows with the same id, including null, are included or excluded together.
Empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from signalmill.operators.columns import temp_column_name
from signalmill.operators.joins import broadcast_if_small, with_lookup
from signalmill.operators.ranking import with_row_number
from signalmill.workspace import materialize

HASH_BITS = 60
BUCKET_BITS = 10


def _sampling_hash(id_col: str, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), id_col), 64 - HASH_BITS)


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key from the source column."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))


def compute_document_sizes(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` so that the text is scanned only once."""
    size = greatest(size.cast("bigint"), lit(0))
    return materialize(
        docs.select(id_col, source_col, size).toDF("doc_id", "source", "size")
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Return one row per ``source`` with its total size in ``source_size``."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    numbered = with_row_number(sources, [asc_nulls_last("source")], "weight", start=0)
    return numbered.withColumn(
        "weight",
        lit([*map(float, weights)])[(col("weight") % len(weights)).cast("int")],
    )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's share of ``budget`` by ``weight``, capped at ``max_epochs * source_size``.

    The excess from capped sources is redistributed until no source exceeds its cap. Null weights count as 0.
    """
    sources = materialize(sources)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= capacity)
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", least(weight * size_per_weight, capacity)
            )
        size_per_weight = next_size_per_weight


def compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Materialize ``targets`` with the number of full ``epochs`` and the hash ``threshold`` for the partial epoch.

    ``sizes`` comes from ``compute_document_sizes``. ``targets`` has ``source``, ``source_size`` and ``target``. A
    source may appear once per budget, so that several budgets are computed in the same passes. After the first
    histogram, only buckets that contain a cutoff are rescanned. Each source's sampled size is within half a
    document of its target.
    """
    target_size = F.round("target").cast("bigint")
    targets = targets.withColumns(
        {"key": _source_key("source"), "rest": try_mod(target_size, "source_size")}
    )
    epochs = coalesce(try_divide(target_size - col("rest"), "source_size"), lit(0))
    targets = materialize(targets.withColumn("epochs", F.round(epochs).cast("bigint")))

    candidates = sizes.filter("size > 0").select(
        _source_key("source").alias("key"),
        _sampling_hash("doc_id", seed).alias("draw"),
        "size",
    )
    cutoffs = (
        targets.filter("rest > 0")
        .selectExpr("key", "rest", "rest AS wanted", "0L AS bucket")
        .distinct()
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = candidates.withColumn("bucket", shiftright("draw", shift))
        histogram = candidates.groupBy("key", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        histogram = histogram.withColumn("parent", shiftright("bucket", BUCKET_BITS))
        preceding_size = F.sum("size").over(
            Window.partitionBy("key", "parent").orderBy("bucket")
        ) - col("size")
        cutoffs = cutoffs.selectExpr("key", "rest", "wanted", "bucket AS parent")
        cutoffs = cutoffs.join(
            histogram.withColumn("before", preceding_size), ["key", "parent"]
        )
        cutoffs = materialize(
            cutoffs.withColumn("wanted", expr("wanted - before")).filter(
                "wanted >= 0 AND wanted < size"
            )
        )
        if cutoffs.filter("lowest < highest").isEmpty():
            break
        cutoff_buckets = broadcast_if_small(cutoffs.select("key", "bucket"))
        candidates = materialize(
            candidates.join(cutoff_buckets, ["key", "bucket"], "left_semi")
        )

    cutoffs = cutoffs.selectExpr(
        "key", "rest", "lowest + if(2 * wanted >= size, 1, 0) AS threshold"
    )
    return materialize(
        targets.join(cutoffs, ["key", "rest"], "left")
        .fillna(0, "threshold")
        .drop("key", "rest")
    )


def with_copy_counts(
    docs: DataFrame,
    thresholds: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each row is sampled, plus its source's ``source_size`` and ``target``.

    ``thresholds`` must have one row per source and be computed with the same ``seed``. Missing sources get 0 copies.
    """
    lookup_col = temp_column_name()
    keyed_thresholds = thresholds.withColumn("key", _source_key("source"))
    plan = col(lookup_col)
    copies = coalesce(
        plan["epochs"] + (_sampling_hash(id_col, seed) < plan["threshold"]).cast("int"),
        lit(0),
    )
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return (
        with_lookup(docs, lookup_col, _source_key(source_col), keyed_thresholds)
        .withColumns(new_columns)
        .drop(lookup_col)
    )


def sample_mixture(
    docs: DataFrame,
    thresholds: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Explode the output of ``with_copy_counts`` into one row per copy, numbered from 1 in ``epoch``."""
    sampled = with_copy_counts(docs, thresholds, id_col, source_col, seed).filter(
        "copies > 0"
    )
    return sampled.withColumn("epoch", explode(sequence(lit(1), "copies")))
