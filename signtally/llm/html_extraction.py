"""Main-text extraction from web pages using shallow text features (Kohlschütter et al., 2010).

Each page is flattened into text blocks. A decision tree classifies each block as content or
boilerplate from its own and its neighbours' word counts and link densities, plus any hints in the
enclosing markup.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.llm.batches import Batches, sizes_to_offsets, split_batches
from signtally.llm.html_blocks import (
    FEATURES,
    MARKUP,
    Block,
    compute_block_features,
    extract_text_blocks,
)
from signtally.llm.rows import clean_text
from signtally.llm.trees import Split, Tree, fit_decision_tree

MAX_TRAINING_PAGES = 1_000

_TREE_DEPTH = 6
_MIN_LEAF_BLOCKS = 25
_WORKING_BYTES = 1 << 22


def fit_block_tree(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Tree:
    """Train the block classifier on pages' ``html`` and ground-truth main ``text``.

    See ``generate_training_pages`` for example input. At most ``max_pages`` pages are sampled by
    hash and collected to the driver. A block is labelled as content if it matches a line of
    ``text``. The tree splits on the markup feature first, because a short block means something
    different on an unmarked page than inside a marked article. A subtree is fitted for each branch.
    """
    sample = (
        labelled_pages.select(clean_text("html"), clean_text())
        .orderBy(F.xxhash64("html"))
        .take(max_pages)
    )
    pages = [extract_text_blocks(row.html) for row in sample]
    content_lines = (set(row.text.split("\n")) for row in sample)
    labels = [
        block.text in lines
        for blocks, lines in zip(pages, content_lines)
        for block in blocks
    ]
    if not labels:
        raise ValueError("the labelled pages hold no text")
    features = _build_feature_matrix(pages)
    markup_index = FEATURES.index("markup")

    def fit_subtree(markup_value: int) -> Tree:
        mask = features[:, markup_index] == markup_value
        mask |= not mask.any()
        subtree_labels = np.array(labels)[mask]
        return fit_decision_tree(
            features[mask], subtree_labels, _TREE_DEPTH, _MIN_LEAF_BLOCKS
        )

    outside, unmarked, inside = map(fit_subtree, MARKUP)
    return Split(markup_index, 0.5, outside, Split(markup_index, 1.5, unmarked, inside))


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. Null or empty HTML yields empty text, and blocks scoring exactly
    0.5 are kept. Rows are processed independently, so there is no shuffle. Null ids and duplicate
    rows are preserved, and other columns are ignored.
    """
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), clean_text("html")
    )
    return df.mapInArrow(
        partial(_extract_text_batches, tree=tree),
        "page_id bigint, url string, text string",
    )


def _extract_text_batches(batches: Batches, tree: Tree) -> Batches:
    for batch in split_batches(batches, "html", _WORKING_BYTES):
        pages = [extract_text_blocks(html) for html in batch["html"].to_pylist()]
        offsets = sizes_to_offsets([len(blocks) for blocks in pages])
        content_masks = np.split(
            tree.predict(_build_feature_matrix(pages)) >= 0.5, offsets[1:-1]
        )
        texts = [
            "\n".join(b.text for b in compress(*page))
            for page in zip(pages, content_masks)
        ]
        yield batch.drop_columns(["html"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _build_feature_matrix(pages: list[list[Block]]) -> np.ndarray:
    rows = [row for blocks in pages for row in compute_block_features(blocks)]
    return np.array(rows, float).reshape(-1, len(FEATURES))
