"""Train the content model on labelled pages and use it to extract main text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetbeat.llm.extraction.dom import Forest, NodeKind, SemanticHint
from fleetbeat.llm.extraction.features import node_features
from fleetbeat.llm.extraction.training_pages import LabelledPage
from fleetbeat.llm.extraction.tree_model import ContentModel
from fleetbeat.llm.support.arrays import offsets_to_segment_ids
from fleetbeat.llm.support.batches import Columns, sanitize_text, with_text_columns


def fit_content_model(labelled_pages: Sequence[LabelledPage]) -> ContentModel:
    """Train on a bounded sample of (html, main text) pairs, with one text block per line.

    Each page is included twice, once with its semantic hints removed, so that the model also
    learns to identify content from text and structure alone.
    """
    examples = [*labelled_pages, *labelled_pages]
    forest = Forest(html for html, _ in examples)
    page_ids = offsets_to_segment_ids(forest.bounds)
    lines = [set(text.split("\n")) for _, text in examples]
    is_main_text = np.array(
        [text in lines[index] for index, text in zip(page_ids, forest.texts)], bool
    )
    hints = np.where(page_ids < len(labelled_pages), forest.mark, SemanticHint.NONE)
    labels = _node_labels(forest, is_main_text & (forest.kind == NodeKind.TEXT))
    return ContentModel.fit(forest, node_features(forest, hints), labels)


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Add or replace `text` with the blocks of `html` whose content probability exceeds 0.5.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined by newlines in document order. Scripts, styles and comments are always excluded.

    Null html produces empty text. Unclosed and unmatched tags are tolerated, and there is no page
    size limit. Rows are processed independently, including duplicates, and other columns are kept.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        forest = Forest(html_batch.to_pylist())
        content_probs = model.marginals(forest, node_features(forest, forest.mark))
        return {"text": forest.page_texts(content_probs > 0.5)}

    return with_text_columns(
        pages_df, extract_batch, "text string", sanitize_text("html")
    )


def _node_labels(forest: Forest, is_main_text: np.ndarray) -> np.ndarray:
    """Label main text blocks and their ancestors as content, up to their lowest common ancestor."""
    block_counts = forest.subtree_sums(is_main_text)
    contains_all = (
        block_counts
        == block_counts[forest.bounds[offsets_to_segment_ids(forest.bounds)]]
    )
    return (block_counts > 0) & (forest.child_sums(contains_all) == 0)
