"""Tests for HTML parsing, BiLSTM gradients and extraction from layouts unseen in training. All data is synthetic."""

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import bilstm
from tastemill.llm.html_blocks import build_path_vocabulary, extract_text_blocks
from tastemill.llm.main_text import extract_main_text, fit_labeller
from tastemill.llm.page_examples import generate_labelled_pages
from tastemill.llm.tables import read_corpus_table
from tastemill.sources.storage import create_local_df
from tests.llm.corpora import (
    PAGE_SCHEMA,
    make_edge_case_pages,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_rows

MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
# In each layout, {0} to {4} are article text and {5} to {8} are boilerplate.
LAYOUTS = [
    "<header><h1>The Daily Thing</h1><nav>{menu}</nav></header><main><article><header><h1>{0}</h1></header><p>{1}"
    "<aside class=promo>{5}</aside><p>{2}<h2>{3}</h2><p>{4}</p></article><section id=comments><h3>2 comments</h3>"
    "<article class=comment><p>{6}</p></article><article class=comment><p>{7}</p></article></section></main>"
    "<footer><p>{8}</p></footer>",
    "<div id=top-bar>{menu}</div><div class=cookieNotice>{5} <a href=#>OK</a></div><div class='wrap has-sidebar'>"
    "<div class=post><h2>{0}</h2><div class=entry-content><p>{1}</p><p>{2}</p><h3>{3}</h3><p>{4}</p></div></div>"
    "<div class=comment-list><div class=comment><b>ann</b><p>{6}</p></div></div>"
    "<div id=sidebar><h3>About</h3><p>{7}</p>{menu}</div></div><div id=footer>{8}</div>",
    "<table><tr><td>{menu}</td><td><h1>{0}</h1><p>{1}</p><p>{2}</p><h2>{3}</h2><p>{4}</p></td></tr></table>"
    "<div><a href=/imprint>Imprint</a> | <a href=/terms>Terms</a></div>",
    "<div class=x1>{menu}</div><div class=x2><h1>{0}</h1><div>{1}</div><div>{2}</div><ul><li>{3}</li></ul><div>{4}"
    "</div></div><form><p>{5}</p><input><button>Send</button></form><div class=x9>{menu}</div>",
    "<h1>{0}</h1><p>{1}</p><p>{2}</p><h2>{3}</h2><p>{4}</p>",
    "<div class=menu>{menu}</div><div id=content><h1>{0}</h1>{1}<br><br>{2}<br><br><b>{3}</b><br><br>{4}</div>"
    "<div class=copyright>{8}</div>",
    "<form id=aspnetForm><div class=header>{menu}</div><div class=content><h1>{0}</h1><p>{1}</p><blockquote>{2}"
    "</blockquote><h2>{3}</h2><p>{4}</p></div><div class=footer>{8}</div></form>",
    "<nav>{menu}</nav><div class=k2>{5}</div><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</article>"
    "<div class=k5><p>{6}</p></div><div class=k8>{8}</div>",
    "<table><tr><td class=menu>{menu}<td class=main><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<tr><td>&copy; {8}</table>",
]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;</p>e<div> </div>", ["a bc d", "e"]),
        (
            "<P>&lt;b&gt; &amp;amp; &#x41;&#66;&copy &unknown;</P>",
            ["<b> &amp; AB© &unknown;"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT >a<!-- <p>b --><style>p{}</style>c',
            ["ac"],
        ),
        ('<a title="1 > 0">a</a> 1 < 2 <br> b<br> <br>c', ["a 1 < 2 b", "c"]),
        (
            "<p hidden>a<p style='display: none'>b<p>c<select><option>d</select><svg/>e<button>f</button>",
            ["ce"],
        ),
        ("a</div></p>b<script>never closed<p>c", ["a", "b"]),
        ("a<!-- never closed<p>b", ["a"]),
        pytest.param(
            "&#" + "9" * 5000 + ";<" * 3 + '<a b="' * 20_000, ["�<;<;<"], id="hostile"
        ),
    ],
)
def test_blocks_contain_only_visible_text(html, texts):
    assert [block.text for block in extract_text_blocks(html, {})] == texts


def test_paths_follow_implied_end_tags():
    html = "<ul class=mainNav><li><b>a<li>b</ul><p><i>c<div>d</div>"
    vocabulary = build_path_vocabulary([html], 99, min_pages=1)
    paths = [
        {token for token, bit in vocabulary.items() if block.path & bit}
        for block in extract_text_blocks(html, vocabulary)
    ]
    list_tokens = {"<ul", "main", "main*", "nav", "<li"}
    assert paths == [
        list_tokens | {"<b", ">b"},
        list_tokens | {">li"},
        {"<p", "<i", ">i"},
        {"<div", ">div"},
    ]


def test_inline_elements_do_not_affect_block_tree_position():
    plain, bold, nested = extract_text_blocks(
        "<div><p>a<p><b><i>b</i></b></p><ul><li>c</ul></div>", {}
    )
    assert bold.parent is plain.parent and (bold.up, bold.down) == (1, 1)
    assert nested.parent is not plain.parent and (nested.up, nested.down) == (1, 2)


def test_gradients_match_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(0)
    weights = {
        name: 3 * values.astype(float)
        for name, values in bilstm.init_weights(5, 4, rng).items()
    }
    inputs = rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def predict():
        return bilstm.predict(weights, inputs @ weights["embed"], offsets)

    def compute_loss():
        return -np.log(np.abs(1 - labels - predict())).mean()

    for name, gradient in bilstm.gradients(weights, inputs, offsets, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        baseline = compute_loss()
        weights[name] += step
        assert compute_loss() - baseline == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
    baseline = predict()
    inputs[4] += 1
    assert (predict() != baseline).tolist() == [False] * 2 + [True] * 6 + [False]


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(generate_labelled_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    texts = [
        " ".join(generate_text(seed, count).split())
        for seed, count in enumerate([6, 60, 35, 4, 50, 15, 45, 30, 12])
    ]
    html = f"<!doctype html><html><body class='single comments-open'>{layout.format(*texts, menu=MENU)}"
    assert labeller.main_texts(pa.array([html]))[0].as_py().split("\n") == texts[:5]


@pytest.mark.parametrize("ending", ["<p>Yes.</p>", "<p>Yes</p>", "<p><b>Yes.<br>"])
def test_keeps_single_word_last_line_of_article(labeller, ending):
    body = "".join(f"<p>{generate_text(seed, 40)}</p>" for seed in range(8))
    html = f"<nav>{MENU}</nav><article><h1>A title</h1>{body}{ending}</article><footer>{generate_text(9, 12)}</footer>"
    assert (
        labeller.main_texts(pa.array([html]))[0].as_py().split("\n")[-1].rstrip(".")
        == "Yes"
    )


def test_extracts_articles_from_sample_pages(spark, labeller):
    def extract_expected_text(html):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", html, re.S)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = read_corpus_table(spark, data_dir("sf0.01"), "pages")
    rows = collect_rows(
        extract_main_text(pages.withColumn("source", pages.html), labeller).select(
            "source", "text"
        )
    )
    assert np.mean([text == extract_expected_text(html) for html, text in rows]) == 1


def test_returns_text_for_every_edge_case_page(spark, labeller):
    pages = with_conflicting_columns(
        create_local_df(spark, make_edge_case_pages(), PAGE_SCHEMA)
    )
    extracted_df = extract_main_text(pages.withColumn("text", pages.url), labeller)
    rows = collect_rows(extracted_df.select("page_id", "text", "n_chars"))
    texts = {page_id: text for page_id, text, _ in rows}
    assert len(rows) == len(make_edge_case_pages()) and all(
        len(text) == n_chars for _, text, n_chars in rows
    )
    assert texts[2] == texts[3] == "" and texts[5] == generate_text(1, 40_000)


def test_training_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        fit_labeller(
            create_local_df(
                spark, [(None, "a"), ("<p></p>", None)], "html string, text string"
            )
        )
