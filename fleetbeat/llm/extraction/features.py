"""Node features for the content model, derived from markup, text and position on the page."""

import numpy as np

from fleetbeat.llm.extraction.dom import Forest, NodeKind, SemanticHint
from fleetbeat.llm.support.arrays import offsets_to_segment_ids, reduce_segments


def node_features(forest: Forest, hints: np.ndarray) -> np.ndarray:
    """Return one feature row per node, given each node's hint. Values are roughly in [0, 1]."""
    page_ids = offsets_to_segment_ids(forest.bounds)
    root = forest.bounds[page_ids]
    node_chars = np.fromiter(map(len, forest.texts), int, len(forest))
    node_non_link_chars = node_chars - forest.link_chars
    ends_sentence = np.array(
        [text[-1:] in (".", "!", "?", "。") for text in forest.texts], bool
    )
    chars = forest.subtree_sums(node_chars)
    non_link_chars = forest.subtree_sums(node_non_link_chars)
    block_counts = forest.subtree_sums(forest.kind == NodeKind.TEXT)
    has_headline = forest.subtree_sums(forest.kind == NodeKind.HEADLINE) > 0
    page_text_ratio = non_link_chars / non_link_chars[root].clip(min=1)

    # An element containing the headline and most of the text is a wrapper, regardless of its hint.
    is_wrapper = has_headline & (page_text_ratio > 0.6) & (block_counts > 2)
    is_boilerplate = (hints == SemanticHint.FURNITURE) & ~is_wrapper
    in_boilerplate = forest.inherited(is_boilerplate)
    is_content = (hints == SemanticHint.CONTENT) & ~in_boilerplate
    in_content = forest.inherited(is_content) & ~in_boilerplate
    has_content_elsewhere = (forest.subtree_sums(is_content)[root] > 0) & ~in_content

    prose_chars = _count_direct_text_chars(
        forest, non_link_chars * ~in_boilerplate, block_counts
    )
    score = prose_chars * (1 + has_headline)
    relative_score = score / reduce_segments(score, forest.bounds, np.maximum)[
        page_ids
    ].clip(min=1)
    is_densest = relative_score == 1
    contains_densest = forest.subtree_sums(is_densest) > 0
    is_candidate = contains_densest & has_headline
    is_article = (
        is_candidate & (forest.child_sums(is_candidate) == 0) & (forest.parent >= 0)
    )
    in_article = forest.inherited(is_article)
    contains_article = forest.subtree_sums(is_article) > 0
    densest_cumsum = np.cumsum(is_densest)
    char_offsets = np.cumsum(node_chars) - node_chars
    columns = [
        *(forest.kind == kind for kind in NodeKind),
        is_boilerplate,
        in_boilerplate,
        is_content,
        in_content,
        has_content_elsewhere,
        forest.inherited(forest.kind == NodeKind.HEADER) & ~in_content,
        block_counts == 0,
        np.log1p(chars / block_counts.clip(min=1)).clip(max=6) / 6,
        (chars - non_link_chars) / chars.clip(min=1),
        forest.subtree_sums(ends_sentence) / block_counts.clip(min=1),
        has_headline,
        page_text_ratio,
        relative_score,
        is_densest,
        forest.inherited(is_densest),
        contains_densest & ~is_densest,
        is_article,
        in_article,
        contains_article & ~is_article,
        contains_article[root] & ~contains_article & ~in_article,
        densest_cumsum > densest_cumsum[root],
        (char_offsets - char_offsets[root]) / chars[root].clip(min=1),
        forest.parent < 0,
    ]
    return np.stack(columns, axis=1, dtype=np.float32)


def _count_direct_text_chars(
    forest: Forest, non_link_chars: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Count non-link characters in each container's child paragraphs, headings and text nodes.

    A container with only a single text block is treated as a paragraph.
    """
    is_text_only = (block_counts == 1) & (
        forest.child_sums(forest.kind == NodeKind.TEXT) == 1
    )
    is_prose = (forest.kind <= NodeKind.HEADING) | (
        is_text_only & (forest.kind == NodeKind.CONTAINER)
    )
    return forest.child_sums(non_link_chars * is_prose) * ~is_prose
