"""Main-text extraction with a tree-structured conditional random field (CRF) over the DOM.

Each element and text node is labelled as content or boilerplate. Node potentials use text statistics, position in the
page and the hashed tags and names of surrounding elements. Parent-child potentials propagate that evidence through the
page, so even a two-word paragraph is kept when it is part of an article. Text nodes with a marginal probability above
0.5 are extracted. All weights are pretrained on synthetic pages with varied layouts, then fine-tuned on the corpus.
"""

from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from adfunnel.llm.arrays import map_texts
from adfunnel.llm.dom import BLOCK_SEPARATOR, Node, joined, parse
from adfunnel.llm.layouts import CONTENT_WORD, generate_synthetic_page
from adfunnel.llm.page_features import EDGE_KINDS, build_page_forest
from adfunnel.llm.random_field import RandomField, fit_crf
from adfunnel.llm.training import SampleSize, collect_bounded_sample

SAMPLE_SIZE = SampleSize(rows=400, bytes=8_000_000)
MAX_SAMPLE_DEPTH = 256
NUM_SYNTHETIC_PAGES = 1_500
# Minimum number of occurrences in the training pages for a feature to get a weight.
MIN_OCCURRENCES = 2


@dataclass(frozen=True)
class ContentModel:
    """A CRF in which label 1 means content, with one node weight for each of the sorted feature `hashes`."""

    hashes: np.ndarray
    field: RandomField

    @classmethod
    def untrained(cls) -> "ContentModel":
        return cls(
            np.empty(0, int),
            RandomField(np.empty(0), np.zeros((len(EDGE_KINDS), 2, 2))),
        )

    def main_text(self, html: Column) -> Column:
        """Extract the content blocks of each full page, in document order and separated by blank lines.

        A page that is null, empty or has no content gives an empty string. Markup may be malformed or nested to any
        depth, and plain text is treated as one block. Duplicate rows get identical text, and empty input gives no rows.
        """
        return map_texts(html, self.main_texts, "string")

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Extract the main text from an in-memory array of pages. See `main_text`."""
        trees = [parse(html) for html in pages.to_pylist()]
        return pa.array(map(joined, trees, self.content(trees)), pa.string())

    def content(self, trees: list[list[Node]]) -> list[list[bool]]:
        """Predict whether each node of each page is content, using a probability threshold of 0.5."""
        forest = build_page_forest(trees).within(self.hashes)
        predictions = iter((self.field.marginals(forest)[forest.places] > 0.5).tolist())
        return [[next(predictions) for _ in tree] for tree in trees]

    def taught(
        self,
        trees: list[list[Node]],
        content_masks: list[list[bool]],
        l2: float,
        steps: int,
        only_new: bool = False,
    ) -> "ContentModel":
        """Return a new model trained on the text node labels in `content_masks`, using this model as the prior.

        If `only_new` is set, existing weights are frozen.
        """
        forest = build_page_forest(trees)
        is_content_text = [
            bool(node.text and is_content)
            for page in zip(trees, content_masks)
            for node, is_content in zip(*page)
        ]
        labels = np.zeros(len(forest.parents), bool)
        labels[forest.places[is_content_text]] = True
        for level in reversed(forest.levels):
            labels[forest.parents[level[labels[level]]]] = True

        observed_hashes, occurrences = np.unique(forest.features, return_counts=True)
        hashes = np.union1d(
            self.hashes, observed_hashes[occurrences >= MIN_OCCURRENCES]
        )
        prior = RandomField(np.zeros(len(hashes)), self.field.edge_weights)
        prior.node_weights[np.searchsorted(hashes, self.hashes)] = (
            self.field.node_weights
        )
        # Freeze the edge weights of non-content children, or enough ads would outweigh an article under the same parent.
        trainable_edges = np.tile([False, not only_new], (len(EDGE_KINDS), 2, 1))
        trainable_mask = RandomField(
            ~(np.isin(hashes, self.hashes) & only_new), trainable_edges
        )
        return ContentModel(
            hashes,
            fit_crf(forest.within(hashes), labels, prior, l2, steps, trainable_mask),
        )


@cache
def general_model(num_pages: int = NUM_SYNTHETIC_PAGES) -> ContentModel:
    """Train a base model from scratch on `num_pages` synthetic pages."""
    trees = [parse(generate_synthetic_page(seed)) for seed in range(num_pages)]
    content_masks = [
        [node.text.startswith(CONTENT_WORD) for node in tree] for tree in trees
    ]
    return ContentModel.untrained().taught(trees, content_masks, l2=0.1, steps=100)


def fit(
    labelled_pages: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    max_depth: int = MAX_SAMPLE_DEPTH,
) -> ContentModel:
    """Fine-tune `general_model` on a sample of rows with `html` and its `main_text`, given as separated blocks.

    The sample is bounded by `sample_size`. Pages deeper than `max_depth` are skipped because each training step
    traverses every tree level. Other columns are ignored, rows are deduplicated and rows without a main text are
    dropped. Returns the general model if there are no examples.
    """
    examples_df = labelled_pages.select(
        col("html").alias("text"), col("main_text").alias("label")
    )
    trees, content_masks = [], []
    for example in collect_bounded_sample(examples_df, sample_size).to_pylist():
        trees.append(parse(example["text"]))
        content_masks.append(_label_main_text_nodes(trees[-1], example["label"]))
    return _fine_tune_model(trees, content_masks, max_depth, only_new=False)


def fit_from_markup(
    pages: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    max_depth: int = MAX_SAMPLE_DEPTH,
) -> ContentModel:
    """Fine-tune as in `fit`, but on unlabelled pages.

    Pages with an `article` or `main` element are easy to classify, so the general model pseudo-labels them. Training
    also uses copies with those tags replaced by `div`, to learn the corpus's class names for pages that lack them.
    """
    examples_df = pages.select(col("html").alias("text"), lit(0).alias("label"))
    sample = collect_bounded_sample(
        examples_df.filter(col("text").rlike(r"(?i)<(article|main)[\s>]")), sample_size
    )
    trees = [parse(html) for html in sample["text"].to_pylist()]
    augmented_trees = [
        [
            replace(node, tag="div") if node.tag in ("article", "main") else node
            for node in tree
        ]
        for tree in trees
    ]
    return _fine_tune_model(
        trees + augmented_trees,
        general_model().content(trees) * 2,
        max_depth,
        only_new=True,
    )


def _fine_tune_model(
    trees: list[list[Node]],
    content_masks: list[list[bool]],
    max_depth: int,
    only_new: bool,
) -> ContentModel:
    examples = [
        example
        for example in zip(trees, content_masks)
        if max(node.depth for node in example[0]) <= max_depth
    ]
    return (
        general_model().taught(*zip(*examples), l2=1.0, steps=30, only_new=only_new)
        if examples
        else general_model()
    )


def _label_main_text_nodes(tree: list[Node], main_text: str) -> list[bool]:
    """Flag text nodes that equal a block of `main_text`. Fragments split by inline markup are matched by substring."""
    blocks = {" ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)}
    text_indices = [index for index, node in enumerate(tree) if node.text]
    fragment_indices = {
        index
        for pair in zip(text_indices, text_indices[1:])
        if not tree[pair[1]].begins_block
        for index in pair
    }
    full_text = BLOCK_SEPARATOR.join(blocks)
    return [
        node.text in (full_text if index in fragment_indices else blocks)
        for index, node in enumerate(tree)
    ]
