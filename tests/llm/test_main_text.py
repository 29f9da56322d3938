"""Tests for main-text extraction on hand-written pages, held-out layouts and sample data. The pages are synthetic."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from paysift.llm import queries
from paysift.llm.boosting import fit_boosted_trees
from paysift.llm.main_text import (
    decode_tree,
    train_default_extractor,
    extract_main_text,
    train_extractor,
)
from paysift.llm.page_layouts import generate_synthetic_pages
from paysift.llm.page_tree import PageTree
from paysift.llm.tables import read_corpus_table
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.pages import (
    FIRST_PARAGRAPH,
    LINKS,
    MISLEADING_MARKUP_CASES,
    HTML_EDGE_CASES,
    SECOND_PARAGRAPH,
    SITE_LAYOUT_CASES,
)

PAGES = {
    f"""<!DOCTYPE html><html><head><title>News</title><style>p {{margin: 0}}</style><script>var t = "</p>";</script>
    </head><body><header><div class="logo">The Daily</div><nav><ul>{LINKS}</ul></nav></header>
    <div id="cookie-banner">We use cookies to improve your visit. <button>Accept</button></div>
    <main><article><h1>Bridge  closed &amp; guarded</h1><p>{FIRST_PARAGRAPH}<!-- note --><div class="ad">Buy shoes now.</div>
    <h2>What&#39;s next</h2><p><b>{SECOND_PARAGRAPH}<br><span hidden>unseen</span><ul><li>Take the <a href="/f">ferry</a>
    across the river.<li>Work from home.</ul></article>
    <section id="comments"><h3>Comments</h3><div class="comment"><p>{SECOND_PARAGRAPH} {FIRST_PARAGRAPH}</p></div></section></main>
    <aside><h3>Most read</h3><p>{FIRST_PARAGRAPH}</p></aside><form><label>Your email</label><input></form>
    <footer>&copy; The Daily</footer></body></html>""": (
        f"Bridge closed & guarded\n{FIRST_PARAGRAPH}\nWhat's next\n{SECOND_PARAGRAPH}\nTake the ferry across the river.\nWork from home."
    ),
    f"""<body><div class="top-menu"><ul>{LINKS}</ul></div><div class="wrap"><div class="postContent"><h1>Flood</h1>
    <p>{FIRST_PARAGRAPH}</p></span></section><p>{SECOND_PARAGRAPH}</p></div><div class="sidebar"><p>{SECOND_PARAGRAPH}</p></div></div>
    <div class="site-footer">All rights reserved.</div>""": f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    f"""<body><div><ul>{LINKS}</ul></div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH} Again.</p></div>
    <div><a href="/about">About</a> | <a href="/jobs">Jobs</a></div>""": f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\n{FIRST_PARAGRAPH} Again.",
    "<nav><a>Home</a></nav><article><h1>Hi</h1><p>Hi</p></article><footer>A long footer, this one.</footer>": "Hi\nHi",
    f"<html><body><nav><ul>{LINKS}</ul></nav><footer>Imprint</footer></body></html>": "",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_default_extractor(spark)


def extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    pages_df = create_local_dataframe(
        spark, enumerate(pages), "page_id long, html string"
    ).withColumn("text", lit("mine"))
    return [
        row.text
        for row in extract_main_text(pages_df, model).orderBy("page_id").collect()
    ]


def test_extracts_main_text_from_hand_written_pages(spark, model):
    assert extract_texts(spark, model, list(PAGES)) == list(PAGES.values())


def test_handles_misleading_markup_and_inline_boilerplate(spark, model):
    actual = extract_texts(
        spark, model, [markup for markup, _ in MISLEADING_MARKUP_CASES.values()]
    )
    assert dict(zip(MISLEADING_MARKUP_CASES, actual)) == {
        name: "\n".join(blocks) for name, (_, blocks) in MISLEADING_MARKUP_CASES.items()
    }


def test_handles_hidden_content_unclosed_links_and_keywords_in_other_attributes(
    spark, model
):
    actual = dict(
        zip(
            HTML_EDGE_CASES,
            extract_texts(
                spark, model, [markup for markup, _ in HTML_EDGE_CASES.values()]
            ),
        )
    )
    mismatches = {
        name: actual[name]
        for name, (_, blocks) in HTML_EDGE_CASES.items()
        if actual[name] != "\n".join(blocks)
    }
    assert not mismatches, "\n".join(
        f"{name}: {[block[:30] for block in mismatches[name].splitlines()]}"
        for name in mismatches
    )


def test_precision_and_recall_on_common_site_builder_layouts(spark, model):
    actual = [
        text.split("\n")
        for text in extract_texts(
            spark, model, [markup for markup, _ in SITE_LAYOUT_CASES.values()]
        )
    ]
    expected = [blocks for _, blocks in SITE_LAYOUT_CASES.values()]
    true_positives = sum(
        len(set(extracted) & set(blocks)) for extracted, blocks in zip(actual, expected)
    )
    assert (
        true_positives / sum(map(len, actual)) >= 0.9
        and true_positives / sum(map(len, expected)) >= 0.9
    )


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages = extract_main_text(
        generate_synthetic_pages(spark, 300, seed=1), model
    ).collect()
    actual, expected = (
        [set(page[column].split("\n")) for page in pages]
        for column in ("text", "main_text")
    )
    true_positives = sum(len(a & b) for a, b in zip(actual, expected))
    assert (
        true_positives / sum(map(len, actual)) > 0.97
        and true_positives / sum(map(len, expected)) > 0.97
    )


def test_handles_null_malformed_duplicate_deeply_nested_and_long_pages(spark, model):
    article = f"<article><h1>Title</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    deeply_nested = (
        "<div>" * 5000
        + f"<article><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>"
    )
    texts = extract_texts(
        spark,
        model,
        [
            None,
            "",
            "<script>a",
            "</p></div><![if <a b='",
            article,
            article,
            deeply_nested,
        ],
    )
    assert texts[:4] == [""] * 4
    assert texts[4] == texts[5] == "\n".join(["Title", *[FIRST_PARAGRAPH] * 20_000])
    assert texts[6] == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert extract_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="no labelled pages"):
        train_extractor(
            create_local_dataframe(spark, [], "html string, main_text string")
        )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<![foo]>a<![ b>c", ["ac"]),
        ("a < b &amp c&#0000000065;&#" + "9" * 5000 + ";", ["a < b & cA\ufffd"]),
        ("<p>a</p", ["a"]),
        ("a<!-- b<p>c", ["a"]),
        ("a<span hidden><span>b</span>c</span>d<hr>e", ["ad", "e"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
    ],
    ids=["sections", "references", "cut off", "open comment", "hidden", "table"],
)
def test_parses_malformed_html_like_a_browser(markup, blocks):
    assert [text for text in PageTree(markup).texts if text] == blocks


def test_decode_tree_finds_optimal_consistent_labelling():
    rng = Random(0)
    for _ in range(100):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        log_odds = [rng.uniform(-3, 3) for _ in parents]
        consistent = (
            labels
            for labels in product([False, True], repeat=8)
            if all(labels[p] for p, is_selected in zip(parents, labels) if is_selected)
        )
        assert tuple(decode_tree(parents, log_odds)) == max(
            consistent, key=lambda labels: np.dot(labels, log_odds)
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_boosted_trees(features[:3000], labels[:3000], trees=20, depth=3)
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_query_extracts_article_from_every_sample_page(spark, large_sample_dir):
    expected = []
    for page in read_corpus_table(spark, large_sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, large_sample_dir), expected)
