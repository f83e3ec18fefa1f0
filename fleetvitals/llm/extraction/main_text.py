"""Train the node classifier and use it to extract the main text from HTML pages."""

import math
from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetvitals.llm.batches import map_slices
from fleetvitals.llm.columns import to_valid_utf8
from fleetvitals.llm.extraction.boosting import Tree, fit_trees, predict_log_odds
from fleetvitals.llm.extraction.dom import Forest, parse_pages
from fleetvitals.llm.extraction.features import (
    compute_node_features,
    compute_node_labels,
)
from fleetvitals.llm.sampling import sample_by_hash
from fleetvitals.storage.workspace import scratch_space


def train_extractor(
    labelled_pages_df: DataFrame, max_nodes: int = 100_000
) -> list[Tree]:
    """Fit boosted trees to classify main-text nodes, on a hash sample of at most ``max_nodes``.

    In the ``html`` column, ``data-main="1"`` marks main-text elements and ``data-main="0"``
    excludes elements nested in them. ``layouts.generate_labelled_pages`` produces such pages.
    """
    pages_df = labelled_pages_df.select(to_valid_utf8("html").alias("html"))
    with scratch_space(pages_df.sparkSession) as scratch:
        nodes_df = scratch.table(
            map_slices(
                pages_df,
                _build_training_examples,
                "features binary, label boolean",
                "html",
            )
        )
        sample = sample_by_hash(nodes_df, max_nodes).toArrow()
    if not pc.any(sample["label"]).as_py():
        raise ValueError('no page has text that is marked with data-main="1"')
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return fit_trees(
        features.reshape(len(sample), -1).T.copy(), sample["label"].to_numpy()
    )


def extract_main_text(pages_df: DataFrame, trees: list[Tree]) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Pages of any length or depth are parsed in full, without a shuffle. Null or
    empty pages, and pages with no article, yield an empty string. Null IDs, null URLs and duplicate
    rows are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    input_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        to_valid_utf8("html").alias("html"),
    )
    schema = "page_id long, url string, text string"
    return map_slices(input_df, partial(_extract_batch, trees), schema, "html")


def decode(forest: Forest, log_odds: np.ndarray) -> list[bool]:
    """Return the most likely consistent selection of nodes, given their log odds.

    A selected node must have a selected parent, and a selected element must have a selected child.
    A bottom-up pass computes the best score for selecting each node; a top-down pass selects them.
    """
    num_nodes = len(forest.parents)
    scores = log_odds.tolist()
    child_gains = [0.0] * num_nodes
    best_child_score = [-math.inf] * num_nodes
    best_child = [-1] * num_nodes
    for block in forest.blocks:
        best_child_score[block.node] = 0.0
    for node in reversed(range(num_nodes)):
        scores[node] += child_gains[node] + min(best_child_score[node], 0.0)
        parent = forest.parents[node]
        if parent != node:
            child_gains[parent] += max(scores[node], 0.0)
            if scores[node] > best_child_score[parent]:
                best_child_score[parent], best_child[parent] = scores[node], node

    selected = [False] * num_nodes
    for node, parent in enumerate(forest.parents):
        if parent == node or selected[parent]:
            selected[node] = scores[node] > 0 or best_child[parent] == node
    return selected


def _build_training_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    forest = parse_pages(batch["html"].to_pylist())
    features = [vector.tobytes() for vector in compute_node_features(forest).T]
    return pa.record_batch({"features": features, "label": compute_node_labels(forest)})


def _extract_batch(trees: list[Tree], batch: pa.RecordBatch) -> pa.RecordBatch:
    forest = parse_pages(batch["html"].to_pylist())
    selected = decode(forest, predict_log_odds(trees, compute_node_features(forest)))
    blocks_by_page = [[] for _ in forest.roots]
    for block in forest.blocks:
        if selected[block.node]:
            blocks_by_page[bisect_right(forest.roots, block.node) - 1].append(
                block.text
            )
    texts = pa.array(["\n\n".join(blocks) for blocks in blocks_by_page], pa.string())
    return batch.drop_columns("html").append_column("text", texts)
