"""Vectorized node feature extraction across all pages in a forest."""

import numpy as np

from fleetvitals.llm.extraction.dom import Forest, Trait

_BOILERPLATE_TRAITS = (
    Trait.HEADER
    | Trait.FORM
    | Trait.HEADER_TOKEN
    | Trait.FURNITURE_TOKEN
    | Trait.COMMENT_TOKEN
)


class _ForestAggregator:
    """Sum and max aggregations over a forest whose nodes are in document order."""

    def __init__(self, forest: Forest) -> None:
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.is_root = self.parents == np.arange(len(self.parents))
        self.roots = np.array(forest.roots)[np.cumsum(self.is_root) - 1]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values)[:-1])

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Sum values over the nodes that start before each node on the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's children."""
        return np.bincount(self.parents, values * ~self.is_root, len(values))

    @staticmethod
    def greatest(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the maximum value in each node's group. Values must be non-negative."""
        group_max = np.zeros(len(values))
        np.maximum.at(group_max, groups, values.astype(float))
        return group_max[groups]


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per feature and one column per node."""
    agg = _ForestAggregator(forest)
    traits = np.array(forest.traits)
    has_trait = {trait: (traits & trait.value > 0).astype(np.int64) for trait in Trait}
    parents = agg.parents
    roots = agg.roots
    ones = np.ones(len(traits), np.int64)

    node_chars = _map_block_values_to_nodes(
        forest, [len(block.text) for block in forest.blocks]
    )
    node_link_chars = np.rint(
        node_chars
        * _map_block_values_to_nodes(forest, [b.link_share for b in forest.blocks])
    )
    node_boilerplate_chars = np.rint(
        node_chars
        * _map_block_values_to_nodes(forest, [b.marked_share for b in forest.blocks])
    )
    char_counts = agg.below(node_chars)
    block_counts = agg.below(has_trait[Trait.TEXT])
    link_density = _safe_ratio(agg.below(node_link_chars), char_counts)
    page_text_ratio = _safe_ratio(char_counts, char_counts[roots])
    density_features = [
        char_counts,
        block_counts,
        _safe_ratio(char_counts, agg.below(ones)),
        _safe_ratio(char_counts, block_counts),
        link_density,
        _safe_ratio(agg.below(node_boilerplate_chars), char_counts),
        page_text_ratio,
        agg.above(link_density > 0.5),
    ]

    # A wrapper with a boilerplate class name such as "has-sidebar" may also contain the article.
    headline_counts = agg.below(has_trait[Trait.HEADLINE])
    landmark_counts = agg.below(has_trait[Trait.ARTICLE] + has_trait[Trait.MAIN])
    is_likely_boilerplate = has_trait[Trait.FURNITURE] | (
        traits & _BOILERPLATE_TRAITS.value > 0
    ) & (headline_counts == 0)
    boilerplate_depth = agg.above(is_likely_boilerplate)
    control_counts = agg.below(has_trait[Trait.HAS_CONTROL])
    markup_features = [
        *has_trait.values(),
        boilerplate_depth,
        headline_counts,
        landmark_counts,
        control_counts,
        control_counts[parents],
    ]
    markup_features.append(agg.above(is_likely_boilerplate & (landmark_counts == 0)))
    markup_features += [
        agg.above(has_trait[trait]) for trait in Trait if trait is not Trait.TEXT
    ]
    for trait in (Trait.ARTICLE, Trait.MAIN, Trait.CONTENT_TOKEN):
        is_content = has_trait[trait] * (boilerplate_depth == 0)
        subtree_counts = agg.below(is_content)
        ancestor_counts = agg.above(is_content)
        markup_features += [
            subtree_counts,
            subtree_counts[roots] - subtree_counts - ancestor_counts + is_content,
        ]

    # The article body is usually the element whose direct paragraphs have the most plain text.
    node_prose_chars = (node_chars - node_link_chars) * (boilerplate_depth == 0)
    subtree_prose_chars = agg.below(node_prose_chars)
    child_prose_chars = agg.children(node_prose_chars)
    content_score = child_prose_chars * (1 - has_trait[Trait.PARAGRAPH]) + agg.children(
        child_prose_chars
    )
    is_top_candidate = (content_score > 0) & (
        content_score == agg.greatest(content_score, roots)
    )
    has_headline_child = agg.children(has_trait[Trait.HEADLINE]) > 0
    position_features = [
        agg.above(ones),
        _safe_ratio(subtree_prose_chars, subtree_prose_chars[roots]),
        _safe_ratio(subtree_prose_chars, subtree_prose_chars[roots])[parents],
        _safe_ratio(content_score, agg.greatest(content_score, roots)),
        agg.above(is_top_candidate),
        agg.below(is_top_candidate),
        agg.earlier(is_top_candidate),
        agg.above(agg.above(is_top_candidate) > 0),
        agg.above(has_headline_child),
        agg.above(headline_counts == 0),
        agg.earlier(has_trait[Trait.HEADLINE]),
        headline_counts[roots],
        _safe_ratio(agg.earlier(node_chars), char_counts[roots]),
        block_counts[roots] - agg.earlier(has_trait[Trait.TEXT]) - block_counts,
    ]

    sibling_counts = agg.children(char_counts > 0)[parents]
    sibling_features = [
        sibling_counts,
        _safe_ratio(char_counts, char_counts[parents]),
        _safe_ratio(char_counts, agg.greatest(char_counts * ~agg.is_root, parents)),
        _safe_ratio(char_counts[parents], sibling_counts),
        _safe_ratio(agg.children(has_trait[Trait.PARAGRAPH])[parents], sibling_counts),
        link_density[parents],
        link_density[parents][parents],
        page_text_ratio[parents],
        page_text_ratio[parents][parents],
    ]
    return np.array(
        [*density_features, *markup_features, *position_features, *sibling_features],
        np.float32,
    )


def compute_node_labels(forest: Forest) -> np.ndarray:
    """Return whether each node's subtree contains text labelled as main text."""
    return (
        _ForestAggregator(forest).below(
            _map_block_values_to_nodes(forest, [b.is_main for b in forest.blocks])
        )
        > 0
    )


def _map_block_values_to_nodes(forest: Forest, values: list[float]) -> np.ndarray:
    node_values = np.zeros(len(forest.parents))
    node_values[[block.node for block in forest.blocks]] = values
    return node_values


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
