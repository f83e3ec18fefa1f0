"""A k-d tree over weighted points in a DataFrame, split at exact weighted medians.

Points are never shuffled. Each tree level runs a few aggregations and collects only per-node bounds
and histograms to the driver. A node is identified by the index of the first leaf in its subtree.
"""

import json
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    from_json,
    get,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

# Sort key bit layout: the coordinate quantized over the node's range, followed by a tie-breaker.
_COORDINATE_BITS = 22
_TIE_BITS = 40

# Histogram bin budget shared by the nodes of a level, and the minimum per node.
_HISTOGRAM_BINS = 16_384
_MIN_BINS = 16


class _Split(NamedTuple):
    dimension: int
    origin: float
    scale: float
    left_leaves: int
    last_left_key: int = -1


class _QuantileSearch(NamedTuple):
    low: int
    high: int
    weight_to_go: float


_SPLIT_TYPE = "dimension: int, origin: double, scale: double, left_leaves: int, last_left_key: long"
_SEARCH_TYPE = "low: long, high: long, weight_to_go: double"


class KdTree:
    """Partitions rows with ``point`` (doubles), ``weight`` and ``tie`` (hash) columns into leaves."""

    def __init__(
        self, points_df: DataFrame, num_dimensions: int, num_leaves: int
    ) -> None:
        """Fit a tree whose leaf weights are as balanced as individual point weights allow.

        Each node is split along its widest dimension, relative to the full dataset. If it has an
        odd number of leaves, the split threshold is shifted from the median proportionally.
        """
        self._levels: list[dict[int, _Split]] = []
        pending_leaf_counts = {0: num_leaves} if num_leaves > 1 else {}
        root_widths = None
        while pending_leaf_counts:
            assigned_df = self.locate(points_df)
            boxes = [
                box
                for box in _collect_bounding_boxes(assigned_df, num_dimensions)
                if box.leaf in pending_leaf_counts
            ]
            if not boxes:
                break
            root_widths = root_widths or _get_box_widths(boxes[0])
            splits = {
                box.leaf: _split_widest_dimension(
                    box, root_widths, pending_leaf_counts[box.leaf]
                )
                for box in boxes
            }
            target_weights = {
                box.leaf: box.weight
                * splits[box.leaf].left_leaves
                / pending_leaf_counts[box.leaf]
                for box in boxes
            }
            thresholds = _find_weighted_quantiles(
                _with_split_key(assigned_df, splits), target_weights
            )
            self._levels.append(
                {n: splits[n]._replace(last_left_key=thresholds[n]) for n in splits}
            )
            pending_leaf_counts = {
                child: leaf_count
                for node, split in splits.items()
                for child, leaf_count in (
                    (node, split.left_leaves),
                    (
                        node + split.left_leaves,
                        pending_leaf_counts[node] - split.left_leaves,
                    ),
                )
                if leaf_count > 1
            }

    def locate(self, points_df: DataFrame) -> DataFrame:
        """Add a ``leaf`` column. Rows with equal ``point`` and ``tie`` get the same leaf."""
        points_df = points_df.withColumn("leaf", lit(0))
        for splits in self._levels:
            next_leaf = expr(
                "leaf + IF(key > split.last_left_key, split.left_leaves, 0)"
            )
            points_df = (
                _with_split_key(points_df, splits)
                .withColumn("leaf", next_leaf)
                .drop("split", "key")
            )
        return points_df


def _collect_bounding_boxes(assigned_df: DataFrame, num_dimensions: int) -> list[Row]:
    coordinates = [col("point")[dimension] for dimension in range(num_dimensions)]
    lower_bounds, upper_bounds = (
        array(*map(agg_func, coordinates)) for agg_func in (F.min, F.max)
    )
    agg_exprs = (
        F.sum("weight").alias("weight"),
        lower_bounds.alias("lows"),
        upper_bounds.alias("highs"),
    )
    return assigned_df.groupBy("leaf").agg(*agg_exprs).collect()


def _get_box_widths(box: Row) -> list[float]:
    return [high - low for low, high in zip(box.lows, box.highs)]


def _split_widest_dimension(
    box: Row, root_widths: list[float], num_leaves: int
) -> _Split:
    widths = _get_box_widths(box)
    widest_dim = max(
        range(len(widths)), key=lambda d: widths[d] / (root_widths[d] or 1)
    )
    scale = (
        (2**_COORDINATE_BITS - 1) / widths[widest_dim] if widths[widest_dim] else 0.0
    )
    return _Split(widest_dim, box.lows[widest_dim], scale, num_leaves // 2)


def _with_split_key(assigned_df: DataFrame, splits: Mapping[int, _Split]) -> DataFrame:
    quantized = floor(expr("(point[split.dimension] - split.origin) * split.scale"))
    key = shiftleft(quantized, _TIE_BITS) + shiftrightunsigned("tie", 64 - _TIE_BITS)
    return assigned_df.withColumn(
        "split", _lookup_node_record(splits, _SPLIT_TYPE)
    ).withColumn("key", key)


def _lookup_node_record(records: Mapping[int, NamedTuple], fields: str) -> Column:
    """Look up each row's node record in a literal array indexed by ``leaf``, or null if missing."""
    lookup_table = [
        records[n]._asdict() if n in records else None for n in range(max(records) + 1)
    ]
    return get(
        from_json(lit(json.dumps(lookup_table)), f"array<struct<{fields}>>"),
        col("leaf"),
    )


def _find_weighted_quantiles(
    keyed_df: DataFrame, target_weights: Mapping[int, float]
) -> dict[int, int]:
    """For each node, find the key whose cumulative weight is closest to the target weight.

    Each pass builds a histogram of the remaining key range and narrows the search to one bin.
    """
    max_key = 2 ** (_COORDINATE_BITS + _TIE_BITS)
    searches = {
        node: _QuantileSearch(0, max_key, target)
        for node, target in target_weights.items()
    }
    thresholds = {}
    while searches:
        for node, bins in _compute_histograms(keyed_df, searches).items():
            remaining_weight = searches.pop(node).weight_to_go
            for low, high, weight in sorted(bins):
                if remaining_weight <= weight:
                    break
                remaining_weight -= weight
            if low < high:
                searches[node] = _QuantileSearch(low, high, remaining_weight)
            else:
                thresholds[node] = low if remaining_weight >= weight / 2 else low - 1
    return thresholds


def _compute_histograms(
    keyed_df: DataFrame, searches: Mapping[int, _QuantileSearch]
) -> dict[int, list[list[int]]]:
    num_bins = max(_MIN_BINS, _HISTOGRAM_BINS // len(searches))
    # Out-of-range keys get a null bin. Filter pushdown would duplicate every level's expressions.
    bin_expr = when(
        expr("key BETWEEN search.low AND search.high"),
        expr(f"(key - search.low) div ((search.high - search.low) div {num_bins} + 1)"),
    )
    bins_df = (
        keyed_df.withColumn("search", _lookup_node_record(searches, _SEARCH_TYPE))
        .groupBy("leaf", bin_expr)
        .agg(F.min("key"), F.max("key"), F.sum("weight"))
    )
    histograms = defaultdict(list)
    for node, bin_index, *bin_stats in bins_df.collect():
        if bin_index is not None:
            histograms[node].append(bin_stats)
    return histograms
