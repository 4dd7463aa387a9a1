"""Feature extraction for the content model: a page's DOM tree with wrappers collapsed, and hashed features per node."""

import zlib
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from adfunnel.llm.dom import HEADING_TAGS, Node
from adfunnel.llm.random_field import Forest

# Bin edges for a node's character count, link density and fraction of the page's text.
LENGTH_BINS = (20, 80, 250, 1000)
LINK_BINS = (0.05, 0.3, 0.7)
PAGE_SHARE_BINS = (0.05, 0.2, 0.5, 1.0)
# Edge types, named after the type of the child node.
EDGE_KINDS = TEXT, ELEMENT = range(2)


@dataclass
class PageForest(Forest):
    """A forest with sparse node `features`, where `owners` holds the node index of each feature.

    An `inherited` feature also applies to all descendants. `places` maps each page's DOM elements and text nodes, in
    order, to their forest node indexes.
    """

    owners: np.ndarray
    inherited: np.ndarray
    places: np.ndarray

    def within(self, vocabulary: np.ndarray) -> "PageForest":
        """Map feature hashes to their indexes in the sorted `vocabulary`, dropping out-of-vocabulary features."""
        is_known = np.isin(self.features, vocabulary)
        indexes = np.searchsorted(vocabulary, self.features[is_known])
        return replace(
            self,
            features=indexes,
            owners=self.owners[is_known],
            inherited=self.inherited[is_known],
        )

    def node_scores(self, weights: np.ndarray) -> np.ndarray:
        values = weights[self.features]
        num_nodes = len(self.parents)
        inherited_scores = np.bincount(
            self.owners, values * self.inherited, num_nodes
        ).astype(float)
        for level in self.levels:
            inherited_scores[level] += inherited_scores[self.parents[level]]
        return inherited_scores + np.bincount(
            self.owners, values * ~self.inherited, num_nodes
        )

    def feature_totals(self, node_values: np.ndarray, num_features: int) -> np.ndarray:
        subtree_totals = node_values.copy()
        for level in reversed(self.levels):
            np.add.at(subtree_totals, self.parents[level], subtree_totals[level])
        values = np.where(
            self.inherited, subtree_totals[self.owners], node_values[self.owners]
        )
        return np.bincount(self.features, values, num_features)


def build_page_forest(trees: list[list[Node]]) -> PageForest:
    """Build a forest, merging each element with a child that holds all its text so that nesting alone has no effect."""
    nodes = []
    features = []
    node_ids = []
    cached_hash = cache(_hash_feature)
    for tree in trees:
        offset = len(node_ids)
        for node, (local_features, markup_features) in zip(
            tree, _extract_node_features(tree)
        ):
            parent = node_ids[offset + node.parent] if node.depth else len(nodes)
            if node.depth and node.chars in (0, tree[node.parent].chars):
                node_ids.append(parent)
            else:
                node_ids.append(len(nodes))
                nodes.append(
                    [parent, nodes[parent][1] + 1 if node.depth else 0, ELEMENT, ()]
                )
            if node.chars:
                nodes[node_ids[-1]][2:] = TEXT if node.text else ELEMENT, local_features
                features += [
                    (node_ids[-1], cached_hash(feature), True)
                    for feature in markup_features
                ]
    features += [
        (node_id, cached_hash(feature), False)
        for node_id, node in enumerate(nodes)
        for feature in node[3]
    ]
    parents, depths, kinds = (
        np.array([node[:3] for node in nodes], int).reshape(-1, 3).T
    )
    owners, hashes, inherited = np.array(features, int).reshape(-1, 3).T
    return PageForest(
        parents,
        depths,
        kinds,
        hashes,
        owners,
        inherited.astype(bool),
        np.array(node_ids, int),
    )


def _hash_feature(feature: tuple) -> int:
    return zlib.crc32(repr(feature).encode())


def _link_density_bin(node: Node) -> int:
    return bisect(LINK_BINS, node.link_chars / max(1, node.chars))


def _find_tag_ancestors(tree: list[Node], tag: str) -> set[int]:
    """Return the indexes of the elements with this tag that contain text, and of all their ancestors."""
    ancestors = set()
    for index in (
        index for index, node in enumerate(tree) if node.tag == tag and node.chars
    ):
        while index not in ancestors:
            ancestors.add(index)
            index = tree[index].parent
    return ancestors


def _find_title_section(tree: list[Node], h1_ancestors: set[int]) -> int | None:
    """Return the nearest ancestor of the last `h1` whose non-link text is mostly outside that title."""
    if not h1_ancestors:
        return None
    title = index = max(h1_ancestors)
    while index and tree[index].chars - tree[index].link_chars < 3 * tree[title].chars:
        index = tree[index].parent
    return index


def _extract_markup_features(node: Node, is_page_container: bool) -> set[tuple]:
    """Return an element's tag and name tokens, scoped because their meaning differs on page containers and anchors."""
    if node.text or not node.depth:
        return set()
    scope = (
        "frame"
        if is_page_container
        else (
            "article"
            if node.tag == "article"
            else "heading" if node.tag in HEADING_TAGS else ""
        )
    )
    is_anchor = node.tag == "section" and len(node.id_words) > 1
    words = [(scope, word) for word in node.names] + [
        ("anchor" if is_anchor else scope, w) for w in node.id_words
    ]
    return {("tag", scope, node.tag), *(("name", *word) for word in words)}


def _extract_node_features(
    tree: list[Node],
) -> Iterator[tuple[list[tuple], set[tuple]]]:
    """Yield each node's local features, and the markup features it doesn't already inherit from an ancestor."""
    h1_ancestors, article_ancestors, main_ancestors = (
        _find_tag_ancestors(tree, tag) for tag in ("h1", "article", "main")
    )
    has_titled_article = any(tree[index].tag == "article" for index in h1_ancestors)
    title_section = _find_title_section(tree, h1_ancestors)
    page_chars = max(1, tree[0].chars - tree[0].link_chars)
    contexts = []
    feature_stack = []
    active_features = set()
    text_runs = _map_text_runs(tree)
    for index, node in enumerate(tree):
        while len(feature_stack) > node.depth:
            active_features -= feature_stack.pop()
        feature_stack.append(
            _extract_markup_features(
                node, index in h1_ancestors or index in main_ancestors
            )
            - active_features
        )
        active_features |= feature_stack[-1]

        article_depth, in_main, in_section = (
            contexts[node.parent] if index else (0, False, False)
        )
        article_depth = min(2, article_depth + (node.tag == "article"))
        contexts.append(
            (
                article_depth,
                in_main or node.tag == "main",
                in_section or index == title_section,
            )
        )
        landmark_features = [
            (
                "article",
                article_depth,
                bool(article_ancestors),
                has_titled_article,
                index in article_ancestors,
            ),
            ("main", contexts[-1][1], bool(main_ancestors), index in main_ancestors),
            (
                "title",
                contexts[-1][2],
                bool(h1_ancestors),
                index in h1_ancestors,
                bool(article_ancestors),
            ),
        ]
        block = text_runs.get(index, node)
        parent = tree[node.parent]
        text_features = [
            (
                "length",
                bisect(LENGTH_BINS, block.chars),
                block.text.endswith((".", "!", "?")),
                bool(article_ancestors),
            ),
            (
                "links",
                _link_density_bin(block),
                _link_density_bin(parent),
                article_depth,
            ),
            (
                "share",
                bisect(PAGE_SHARE_BINS, (block.chars - block.link_chars) / page_chars),
                bool(article_ancestors),
            ),
            ("whole page", node.chars == tree[0].chars),
        ]
        yield [
            (bool(node.text), *feature) for feature in landmark_features + text_features
        ], feature_stack[-1]


def _map_text_runs(tree: list[Node]) -> dict[int, Node]:
    """Map each text node to the text run containing it, so that link text is scored with its surrounding sentence."""
    runs, run = {}, None
    for index, node in enumerate(tree):
        if node.text:
            run = runs[index] = Node("#text", 0, 0) if node.begins_block else run
            run.text, run.chars, run.link_chars = (
                node.text,
                run.chars + node.chars,
                run.link_chars + node.link_chars,
            )
    return runs
