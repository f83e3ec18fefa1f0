"""Mix sources to target weights, using full epochs plus a quality-weighted partial epoch.

The partial epoch is sampled without replacement as in Efraimidis and Spirakis, "Weighted random
sampling with a reservoir" (2006): each document gets an exponential key divided by its quality, and
a source's documents are selected in key order until they fill its remaining word budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    make_valid_utf8,
    nanvl,
    regexp_count,
    struct,
    xxhash64,
)

from fleetvitals.llm.columns import row_key, text_or_empty, unit_hash, word_count
from fleetvitals.llm.prefix_sums import (
    quantile_to_bucket,
    compute_bucket_offsets,
    with_prefix_sum,
)
from fleetvitals.llm.repeats import salt_skewed_hashes
from fleetvitals.storage.workspace import Scratch, materialize, scratch_folder

# Budgets are computed on the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 200_000

# Floor for low or missing quality scores, so that every document can be sampled.
MIN_QUALITY = 0.01

_BUDGET_SCHEMA = pa.schema(
    {
        "source_id": pa.int32(),
        "name": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.int32(),
        "rest": pa.float64(),
    }
)


def prose_quality() -> Column:
    """Return a quality score from 0 to 1 that decreases with the symbol-to-character ratio."""
    text = text_or_empty()
    symbol_count = regexp_count(text, lit(r"[#$%&*+<=>@\\^_{|}~]"))
    return F.pow(1 - symbol_count / greatest(length(text), lit(1)), 4)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much to sample from each source.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that
    takes the sources, sorted by code point with null last, and returns their weights. The target
    word count is ``scale`` times that of the corpus. Each source is capped at ``max_epochs`` epochs
    and any excess is redistributed to the others. ``quality`` returns a column, from 0 to 1, used
    as the sampling weight within a source.
    """

    weights: Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
    scale: float = 1.0
    max_epochs: int = 3
    quality: Callable[[], Column] = prose_quality
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return the target word count for each source, given the source sizes."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        configured = self.weights
        if callable(configured):
            configured = dict(zip(sources, configured(sources)))
        weights = {
            source: Fraction(configured[source])
            for source in sources
            if configured.get(source, 0) > 0
        }
        targets = dict.fromkeys(sources, Fraction(0))
        words_left = Fraction(self.scale) * sum(sizes.values())
        weight_left = sum(weights.values())
        # Start with the sources that hit the epoch cap first, so their excess goes to later ones.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            allocation = words_left * weights[source] / weight_left
            targets[source] = min(allocation, Fraction(self.max_epochs * sizes[source]))
            words_left -= targets[source]
            weight_left -= weights[source]
        return targets


def compute_mix_decisions(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the copy count for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and ``taken``. Documents are never truncated, so a source misses its target by at
    most half a document. The result is deterministic for the same rows and seed.

    A null source is treated as a separate source, and null or empty texts have size 0. Up to eight
    rows with the same id (including null), text and source are sampled together as one document;
    larger groups are sampled row by row. Other columns are ignored. Empty input gives empty output.
    """
    _, narrow_df = _assign_sampling_keys(docs, config)
    return _with_copy_counts(
        narrow_df, _build_sampling_plan(narrow_df, config)
    ).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate full rows according to ``compute_mix_decisions``, without shuffling any text."""
    keyed_df, narrow_df = _assign_sampling_keys(docs, config)
    plan = _build_sampling_plan(narrow_df, config)
    explode_copies = explode(array_repeat(lit(0), col("copies")))
    return (
        _with_copy_counts(keyed_df, plan)
        .select("document", explode_copies)
        .select("document.*")
    )


def _assign_sampling_keys(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Add a sampling ``key``. Return the full rows and a materialized copy without ``document``."""
    quality = greatest(
        nanvl(config.quality().cast("double"), lit(0.0)), lit(MIN_QUALITY)
    )
    df = docs.select(
        struct("*").alias("document"),
        "doc_id",
        make_valid_utf8(col("source").cast("string")).alias("source"),
        word_count().alias("size"),
        least(quality, lit(1.0)).alias("quality"),
        xxhash64(row_key(), "source").alias("row_hash"),
    )
    df, narrow_df = salt_skewed_hashes(df, Scratch(scratch_folder(docs.sparkSession)))
    key = -log(unit_hash("row_hash", lit(config.seed))) / col("quality")
    return df.withColumn("key", key), narrow_df.withColumn("key", key)


def _build_sampling_plan(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's budget with ``last_key``, the largest key in its partial epoch."""
    budgets = _compute_source_budgets(keyed_df, config)
    # The key CDF assuming exponentially distributed quality, which balances buckets well enough.
    bucket = quantile_to_bucket(1 - 1 / (1 + col("key"))).alias("bucket")
    words_by_key = (
        _join_on_source(keyed_df, budgets)
        .groupBy("source_id", "rest", bucket, "key")
        .agg(F.sum("size").alias("words"))
    )
    offsets = compute_bucket_offsets(words_by_key, "source_id", col("words"))
    cutoff_keys = (
        with_prefix_sum(words_by_key, offsets, "source_id", "key", col("words"))
        .filter("before + words / 2 < rest")
        .groupBy("source_id")
        .agg(F.max("key").alias("last_key"))
    )
    return materialize(budgets.join(broadcast(cutoff_keys), "source_id", "left"))


def _compute_source_budgets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    sizes = dict(
        keyed_df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    budgets = []
    for source_id, (source, target) in enumerate(config.targets(sizes).items()):
        epochs, remainder = divmod(target, sizes[source] or 1)
        values = (
            source_id,
            source,
            sizes[source],
            float(target),
            epochs,
            float(remainder),
        )
        budgets.append(dict(zip(_BUDGET_SCHEMA.names, values)))
    return keyed_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(budgets, _BUDGET_SCHEMA)
    )


def _join_on_source(keyed_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return keyed_df.join(broadcast(lookup_df), col("source").eqNullSafe(col("name")))


def _with_copy_counts(keyed_df: DataFrame, plan: DataFrame) -> DataFrame:
    copies = expr("epochs + IF(key <= last_key, 1, 0)")
    return _join_on_source(keyed_df, plan).withColumn("copies", copies)
