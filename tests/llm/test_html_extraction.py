import html
import random
import re
import time
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests import by_hand
from tests.compare import assert_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    prose,
    with_conflicting_columns,
)
from tickloom.llm import plans
from tickloom.llm.chain_crf import ChainCrf, Chains
from tickloom.llm.html_blocks import parse_page
from tickloom.llm.html_extraction import PRIOR, extract_main_text, fit_extractor

# Synthetic page layouts, ranging from fully semantic markup to no semantic hints.
LAYOUTS = {
    "sections": """<header><h1>Daily Made-up</h1><p>{0}</p></header><nav>{links}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<aside><p>{1}</p></aside><footer>{links}</footer><section id="comments">
        <article><p>{2}</p></article></section></article></main><form><p>{3}</p></form><footer><p>{4}</p></footer>""",
    "class_names": """<div class="cookie-banner"><p>{0}</p></div><div id="mainMenu">{links}</div>
        <div class="page has-sidebar"><div class="post"><h2>{title}</h2>{body}
        <div class="ad-slot"><p>{1}</p></div></div>
        <div class="comments"><div><p>{2}</p></div></div><div class="sidebar"><p>{3}</p></div></div>
        <div class="footer">{4}</div>""",
    "table": """<form id="page"><table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{0}
        <tr><td colspan=3>&copy; {1}</table></form>""",
    "nameless": """<div class="c1">{links}</div><div class="c2">{0}</div>
        <div class="c3"><h1>{title}</h1><div>{body}
        </div><div class="c4"><h3>3 Comments</h3><div><p>{2}</p></div><div><p>{3}</p></div></div><div>{4}</div>""",
    "wrapped": """<div><div>{links}</div><div>{0}</div><div><h1>{title}</h1>{body}</div>
        <div><div><p>{1}</p></div><div><p>{2}</p></div></div><div>{4}</div></div>""",
    "comments_as_articles": """<nav>{links}</nav><div class="story"><h1>{title}</h1>{body}</div>
        <section><article><p>{0}</p></article><article><p>{1}</p></article></section>""",
    "headline_outside": """<nav>{links}</nav><main><h1>{title}</h1><article>{body}</article>
        <section><h2>More</h2><p>{0}</p></section></main><footer>{1}</footer>""",
    "no_heading": "<div>{links}</div><div><p>{0}</p></div><div><p>{title}</p>{body}</div><div><p>{1}</p></div>",
}


def generate_page(rng, layout):
    """Return a synthetic HTML page and its expected main text."""
    lines = [
        prose(rng, 6),
        *(
            prose(rng, n_words)
            for n_words in [40, *rng.choices([2, 15, 50], k=rng.randint(0, 6))]
        ),
    ]
    links = (
        "<ul>"
        + "".join(f'<li><a href="/{word}">{word}</a>' for word in prose(rng, 5).split())
        + "</ul>"
    )
    body = "".join(f"<p>{line}</p>" for line in lines[1:])
    boilerplate = [prose(rng, rng.randint(5, 35)) for _ in range(5)]
    page = LAYOUTS[layout].format(*boilerplate, links=links, title=lines[0], body=body)
    return (
        f"<html><head><title>{lines[0]} | Daily Made-up</title></head><body>{page}</body></html>",
        "\n".join(lines),
    )


def make_labelled_pages(spark, examples):
    rows = [(page_id, *example) for page_id, example in enumerate(examples)]
    return spark.createDataFrame(rows, "page_id long, html string, gold string")


def compute_exact_match_rate(pages_df, model):
    return (
        extract_main_text(pages_df, model)
        .agg(avg((col("text") == col("gold")).cast("int")))
        .first()[0]
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_corpus):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", page.split("<article>")[1].split("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in by_hand.rows(sample_corpus, "pages")
    ]
    assert_rows(
        plans.main_texts(spark, sample_corpus),
        [(*row, len(row[2])) for row in expected],
    )


def test_extractor_generalizes_to_unseen_layouts(spark, sample_corpus):
    rng = random.Random(0)
    model = fit_extractor(spark.read.parquet(f"{sample_corpus}/pages.parquet"))
    for layout in LAYOUTS:
        assert (
            compute_exact_match_rate(
                make_labelled_pages(
                    spark, [generate_page(rng, layout) for _ in range(50)]
                ),
                model,
            )
            >= 0.95
        ), layout


def test_explicit_labels_override_prior(spark):
    def generate_page_with_boilerplate_quote(rng):
        page, text = generate_page(rng, "nameless")
        return (
            page.replace("</p>", f"</p><blockquote>{prose(rng, 9)}</blockquote>", 1),
            text,
        )

    rng = random.Random(0)
    train_df, test_df = (
        make_labelled_pages(
            spark, [generate_page_with_boilerplate_quote(rng) for _ in range(size)]
        )
        for size in (200, 50)
    )
    assert compute_exact_match_rate(test_df, PRIOR) == 0
    assert (
        compute_exact_match_rate(
            test_df, fit_extractor(train_df, 100, main_text="gold")
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a&amp;lt; &nbsp;&#x1F600;&#228;\n b<b>c</b>&bogus; 1 < 2<P>d<br>e<br> <br>f",
            ["a&lt; 😀ä bc&bogus; 1 < 2", "d e", "f"],
        ),
        (
            '<script>"</p>x"</SCRIPT ><style>p{}</style><!-- <p>y --><a title="a>b">z</a><![odd]>',
            ["z"],
        ),
        (
            "<div hidden><p>x</div><i style='display: none'>y</i>a<select><option>b</select><svg/>c",
            ["ac"],
        ),
        (
            "</div>a<div>b<b><p>c</b>d</div>e<h1>f</h2>g<script>never closed",
            ["a", "b", "cd", "e", "f", "g"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=["text", "not_text", "hidden", "misnested", "huge_reference"],
)
def test_parse_page_extracts_text_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize(
    "fragment", ["<a ", "<div>x", "<b>", "<!--", "</p>", '<a x="', "<li><i>"]
)
def test_parses_malformed_html_in_linear_time(fragment):
    start = time.process_time()
    parse_page(fragment * 30_000)
    assert time.process_time() - start < 5


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    chains = [rng.integers(0, 16, size).tolist() for size in (1, 5, 3, 6)]
    labels = [rng.integers(0, 2, len(chain)).tolist() for chain in chains]

    def build_crf(params):
        return ChainCrf(params[:4], params[4:].reshape(2, 2, 2), switch=8)

    def score(crf, chain, path):
        emission_score = (
            path @ (np.array(chain)[:, None] >> np.arange(4) & 1) @ crf.weights
        )
        return emission_score + sum(
            crf.transitions[bits >> 3, *step]
            for bits, step in zip(chain[1:], pairwise(path))
        )

    def loss(params):
        path_scores = [
            [
                score(build_crf(params), chain, path)
                for path in product((0, 1), repeat=len(chain))
            ]
            for chain in chains
        ]
        gold_scores = [score(build_crf(params), *pair) for pair in zip(chains, labels)]
        return sum(map(np.logaddexp.reduce, path_scores)) - sum(gold_scores)

    params = rng.normal(size=12)
    actual_loss, gradient = build_crf(params).loss(Chains(chains, labels))
    assert actual_loss == pytest.approx(loss(params))
    assert np.allclose(
        gradient,
        [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in 1e-6 * np.eye(12)
        ],
    )
    for chain in chains:
        best_path = max(
            product((0, 1), repeat=len(chain)),
            key=lambda path: score(build_crf(params), chain, path),
        )
        assert build_crf(params).decode(chain) == list(best_path)


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>A line of text.</p>" * 20_000
    sources = [
        None,
        "",
        "<nav><a href=/>Home</a></nav>",
        "Plain text, no tags.",
        "Plain text, no tags.",
        long_page,
    ]
    pages_df = make_dataframe(
        spark, "pages", [(None, None, source) for source in sources]
    )
    pages_df = with_conflicting_columns(pages_df).withColumn("text", lit(1))
    output_rows = extract_main_text(pages_df, fit_extractor(pages_df)).collect()
    assert [row.text for row in output_rows] == [
        "",
        "",
        "",
        *sources[3:5],
        "\n".join(["A line of text."] * 20_000),
    ]
    assert_conflicting_columns_preserved(output_rows)


def test_fit_on_empty_input_returns_prior(spark):
    empty_df = make_dataframe(spark, "pages", [])
    assert (
        fit_extractor(empty_df) is PRIOR
        and extract_main_text(empty_df, PRIOR).isEmpty()
    )
