"""Tests for main text extraction. The hand-written HTML pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from fleetbeat.llm import queries
from fleetbeat.llm.extraction import (
    extract_main_text,
    fit_content_model,
    landmark_labelled_pages,
    starter_pages,
)
from fleetbeat.llm.extraction.dom import Forest
from fleetbeat.llm.extraction.tree_model import ContentModel
from fleetbeat.llm.inputs import read_table
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import create_df, collect_sorted

PAGES_SCHEMA = "page_id long, html string"
ARTICLE_BLOCKS = [
    "A new bridge opens",
    generate_prose(60, 1),
    generate_prose(35, 2),
    "Short one.",
    generate_prose(80, 3),
]
BODY = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{generate_prose(40, 10 + n)}</p></div>"
    for n in range(30)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments>{COMMENTS}</section></main><aside><p>{generate_prose(50, 4)}</aside>"
    f"<footer><p>{generate_prose(20, 5)}</footer>",
    "named": f"<div class='cookie-bar'><p>{generate_prose(30, 4)}</div><div class='wrap with-sidebar'>"
    f"<div id=story>{BODY}<div class=adSlot>{generate_prose(12, 5)}</div><div class=comments>"
    f"{COMMENTS}</div></div><div class=sidebar><p>{generate_prose(40, 6)}</div></div>"
    "<form><label>Mail</label></form>",
    "anonymous": f"<div>{LINKS}</div><div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div></div>"
    f"<div>{COMMENTS}</div><div>{generate_prose(15, 4)}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{generate_prose(12, 4)}</table>",
    "one form": f"<form><div>{LINKS}</div><div>{BODY}</div><div>{generate_prose(9, 4)}</div></form>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    corpus_pages = landmark_labelled_pages(read_table(spark, sample_dir, "pages"))
    return fit_content_model(corpus_pages + starter_pages())


def extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    result_df = extract_main_text(
        create_df(spark, list(enumerate(pages)), PAGES_SCHEMA), model
    )
    return [text for _, text in collect_sorted(result_df, "page_id", "text")]


def test_every_sample_article_is_extracted_exactly(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted(read_table(spark, sample_dir, "pages")):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_main_text(spark, sample_dir)) == expected


def test_extracts_article_from_hand_written_layouts(spark, model):
    actual = dict(zip(LAYOUTS, extract_texts(spark, model, list(LAYOUTS.values()))))
    assert actual == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE_BLOCKS))


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages, expected_texts = zip(*starter_pages(200, seed=1))
    assert (
        np.mean(np.array(extract_texts(spark, model, pages)) == expected_texts) > 0.95
    )


def test_marginals_match_brute_force_enumeration():
    forest = Forest(["<div><p>a<p>b</div>c", "<ul><li>d"])
    rng = np.random.default_rng(5)
    features = rng.normal(size=(len(forest), 4))
    weights = rng.normal(size=(3, 4))
    begin_scores, end_scores, continue_scores = weights @ features.T
    labels = np.array(list(product([False, True], repeat=len(forest))))
    parent_labels = labels[:, forest.parent] & (forest.parent >= 0)
    scores = (
        (~parent_labels & labels) @ begin_scores
        + (parent_labels & ~labels) @ end_scores
        + (parent_labels & labels) @ continue_scores
    )
    potentials = np.exp(scores)
    marginals = ContentModel(weights).marginals(forest, features)
    assert marginals == pytest.approx(potentials @ labels / potentials.sum())


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp;lt; b&#33;\n\t <B>bo</B>ld&nbsp;<br>c < d",
            "a &lt; b! bold\nc < d",
        ),
        (
            "<title>t</title><SCRIPT>'<p>x'</script ><style>p{}</style><!-- <p>y -->z",
            "z",
        ),
        ("<p title='1 > 0' id=\"<\">a</div></p></p>b<p class='cut off", "a\nb"),
        ("<div>" * 5000 + "deep<script>never closed", "deep"),
    ],
    ids=["references", "unseen text", "stray tags", "nesting"],
)
def test_markup_is_stripped_from_text(page, blocks):
    forest = Forest([page])
    assert forest.page_texts(np.ones(len(forest), bool)) == [blocks]


def test_edge_case_rows_are_preserved(spark, model):
    lines = [f"Line {i}." for i in range(50_000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(lines)}</article>"
    rows = [(None, None), (1, ""), (3, BODY), (3, BODY), (4, long_page)]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "text draw"
    )
    actual = collect_sorted(extract_main_text(pages_df, model), "page_id", "text")
    article_text = "\n".join(ARTICLE_BLOCKS)
    assert actual == [
        (None, ""),
        (1, ""),
        (3, article_text),
        (3, article_text),
        (4, "\n".join(lines)),
    ]
    assert (
        landmark_labelled_pages(pages_df)
        == landmark_labelled_pages(pages_df.limit(0))
        == []
    )
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
