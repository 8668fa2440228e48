"""Tests for leaf block parsing, the linear-chain CRF, and main text extraction from synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from hubtally.llm.block_features import extract_block_features
from hubtally.llm.crf import fit_crf, marginals, viterbi
from hubtally.llm.dom import Page
from hubtally.llm.extraction import (
    AFTER,
    BEFORE,
    INSET,
    MAIN,
    extract_main_text,
    fit_extractor,
    label_blocks,
)
from tests.llm.corpus import generate_text, read_parquet_rows, add_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_rows

LABELLED_PAGES_SCHEMA = "html string, main_text string"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>one<P>two<br>lines</p>tail", ["one", "two lines", "tail"]),
        ("<div>un<b>brok</b>en <i>\n word</div>", ["unbroken word"]),
        ("a &lt;p&gt; &amp;amp; &#x1F600;&nbsp;1 < 2", ["a <p> &amp; 😀 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>c -->text<!-- open',
            ["text"],
        ),
        ("<a title=\"a > b\" href=x>link</a><img alt='>'>", ["link"]),
        (
            "<div hidden><p>x</p></div><p style='display: none'>y<p>z<select><option>o</select><svg/>!",
            ["z!"],
        ),
        (
            "<ul><li>a<li>b<ol><li>c</ol>d</ul></div><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        (f"&#{'9' * 5000};<![bogus[x]]><?pi?><p", ["�"]),
    ],
    ids=range(8),
)
def test_parses_leaf_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a ", "<!--", "</b>", '<p a="', "<", "<script ", "<b><p>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    page = Page(unit * 30_000)
    assert len(extract_block_features(page)) == len(page.blocks)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5])
    scores = rng.normal(size=(9, 3)) * 2
    transitions = rng.normal(size=(3, 3)) * 2
    best_paths = []
    unary_marginals = []
    pairwise_marginals = np.zeros((3, 3))
    for emissions in filter(len, np.split(scores, np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        weights = np.exp(
            emissions[range(len(emissions)), paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        probabilities = weights / weights.sum()
        one_hot_states = np.eye(3)[paths]
        best_paths += paths[probabilities.argmax()].tolist()
        unary_marginals.append(np.einsum("p,pts->ts", probabilities, one_hot_states))
        pairwise_marginals += np.einsum(
            "p,pta,ptb->ab",
            probabilities,
            one_hot_states[:, :-1],
            one_hot_states[:, 1:],
        )
    assert viterbi(scores, transitions, lengths).tolist() == best_paths
    assert all(
        map(
            np.allclose,
            marginals(scores, transitions, lengths),
            (np.vstack(unary_marginals), pairwise_marginals),
        )
    )


def test_crf_infers_ambiguous_labels_from_neighbours():
    sequences = [
        [[first_feature], ["blank"], ["blank"]] for first_feature in ("low", "high")
    ] * 30
    model = fit_crf(sequences, [[0, 0, 0], [1, 1, 1]] * 30, states=2)
    paths = model.decode([[["high"], ["blank"], ["unseen"]], [], [["low"], ["blank"]]])
    assert [path.tolist() for path in paths] == [[1, 1, 1], [], [0, 0]]


def test_labels_blocks_from_main_text():
    blocks = ["The", "The title", "The title", "advert", "text", "footer"]
    assert label_blocks(blocks, "The  title\ntext") == [
        BEFORE,
        BEFORE,
        MAIN,
        INSET,
        MAIN,
        AFTER,
    ]
    assert label_blocks(blocks, "") == [BEFORE] * 6
    assert label_blocks(blocks, "The title tex") is None


@pytest.fixture(scope="module")
def articles(medium_tables):
    """Return each stored page's HTML paired with the text of its article element."""
    pages = [row["html"] for row in read_parquet_rows(medium_tables, "pages")]
    article_bodies = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    ]
    return [
        (page, " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split()))
        for page, body in zip(pages, article_bodies)
    ]


@pytest.fixture(scope="module")
def model(spark, articles):
    return fit_extractor(
        make_df(
            spark, LABELLED_PAGES_SCHEMA, [*articles[::2], (None, "x"), ("<p>a", "b")]
        ),
        max_pages=100,
    )


def test_extracts_exact_article_text_from_held_out_pages(spark, articles, model):
    result_df = extract_main_text(
        make_df(spark, LABELLED_PAGES_SCHEMA, articles[1::2]), model
    )
    assert all(
        row == (row[0], row[0], len(row[0]))
        for row in collect_sorted_rows(result_df, "main_text", "text", "n_chars")
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_pages(spark, model):
    lines = [generate_text(seed, 30) + " 𝒳." for seed in range(3000)]
    menu = "<nav><ul><li><a href=/>Home</a></ul></nav>"
    pages = [
        None,
        "",
        "<script>x",
        menu,
        *[f"{menu}<article><p>{'<p>'.join(lines)}</article><footer>©</footer>"] * 2,
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id int, html string", enumerate(pages)), "text", "n_chars"
    )
    texts = [
        row[1:]
        for row in collect_sorted_rows(
            extract_main_text(pages_df, model), "page_id", "text", "n_chars"
        )
    ]
    assert texts == [("", 0)] * 4 + [(" ".join(lines), len(" ".join(lines)))] * 2
    assert collect_sorted_rows(
        extract_main_text(pages_df.filter("page_id = 0"), model), "text"
    ) == [("",)]
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_fit_extractor_requires_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(make_df(spark, LABELLED_PAGES_SCHEMA, []))
