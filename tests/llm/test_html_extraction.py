"""Tests for main-text extraction on synthetic pages, and for the CRF against brute force."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from orderlens.frames import create_local_dataframe
from orderlens.llm import queries
from orderlens.llm.crf import SequenceBatch, Crf
from orderlens.llm.html_blocks import extract_leaf_blocks
from orderlens.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    extract_main_text_batch,
)
from orderlens.llm.page_examples import composed_page, generate_synthetic_pages
from tests.llm import corpus

MAIN_TEXT_LINES = ["Tides & towns", corpus.prose(1, 50), "Short.", corpus.prose(2, 30)]
UNRELATED_TEXT = corpus.prose(3, 70)
HTML_FRAGMENTS = {
    "h": "<h1>Tides &amp; <i>towns</i></h1>",
    "a": f"<p>{MAIN_TEXT_LINES[1]}</p><p>Short.",
    "b": f"<p>\n {MAIN_TEXT_LINES[3]} </p>",
    "links": '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>',
    "other": f"<p>{UNRELATED_TEXT}</p>",
    "legal": "&copy; 2024 Some Paper. All rights reserved.",
}
LAYOUTS = [
    "{h}{a}{b}",
    "<nav>{links}</nav><article>{h}{a}{b}</article><aside>{other}</aside><footer>{legal}",
    "<header><h1>Some Paper</h1>{links}</header><main>{h}{a}<div class=ad>{other}</div>{b}</main>",
    "<article><header>{h}</header>{a}{b}<section id=comments><article>{other}</article>{other}",
    "<div id=cookieBanner>{other}</div><div class='post has-sidebar'>{h}<div class=entry-content>"
    "{a}{b}</div></div><div class=comment-list><div class=content>{other}{other}</div></div>",
    "<form><div class=menu>{links}</div><div id=story>{h}{a}{b}</div><div id=foot>{other}</form>",
    "<table><tr><td>{links}<td>{h}{a}{b}<tr><td>{legal}</table>",
    "<div class=c1>{links}</div><div class=c2>{h}{a}{b}</div><div class=c3><h3>2 comments</h3>"
    "<div><b>Kim</b>{other}</div><div><b>Sam</b>{other}</div></div><div class=c4>{legal}</div>",
    "<div>{links}</div><div><div>{h}{a}{b}</div><div><h3>About</h3>{other}</div></div>{legal}",
    "<article>{h}{a}<form>{other}<button>Go</button></form><aside>{other}</aside>{b}</article>",
    "<nav>{links}</nav><div class=layout-sidebar><div>{h}{a}{b}</div><aside>{legal}</aside></div>",
    "<div class=story>{h}{a}</div><div class=ad>{other}</div><div class=story>{b}</div>{legal}",
    "<div>{links}</div><div>{h}{a}<div><a href=/buy>Buy one, get one free.</a></div>{b}</div>",
    "<main><article>{h}{a}{b}</article><article><h2><a href=/2>Next</a></h2>{other}</article>",
    "<article>{h}{a}<div class=adbox>{other}</div>{b}<div class=cookiebar>{other}</div></article>",
    "<article>{h}{a}<div class=werbung>{other}</div>{b}<div id=commentaires>{other}</div>",
    "<article>{h}{a}<div aria-label=Advertisement>{other}</div>{b}</article>",
    "<article>{h}<div class=margin-top>{a}</div><div class=border-bottom>{b}</div></article>",
    "<nav>{links}</nav><article><a href=/this>{h}</a>{a}{b}</article><footer>{legal}</footer>",
    "<nav>{links}</nav><article>{h}{a}{b}<h3>More on this</h3>{links}</article>",
    "<article>{h}{a}{b}<section><h2>Comments</h2><div><b>Kim</b>{other}</div></section></article>",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_texts(spark, model, pages) -> list[str]:
    pages_df = corpus.with_conflicting_columns(
        create_local_dataframe(spark, zip(pages), "html string").coalesce(2)
    )
    return [
        row.score for row in extract_main_text(pages_df, model, into="score").collect()
    ]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b> \n c&nbsp;&#233;&lt;p&gt;<p>d<br>e", ["ab c é<p>", "d", "e"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no -->a<svg><g>no</svg>b',
            ["ab"],
        ),
        (
            "<p hidden>no<p>a<i style='display: none'>no</i><div hidden><p>no</div>b",
            ["a", "b"],
        ),
        ("</div></b><ul><li>a<li><b>b</ul>c", ["a", "b", "c"]),
        ("1 < 2<![odd[ x ]]><p>c<a href='cut", ["1 < 2", "c"]),
        (f"a&#{'9' * 5000};<!-- cut", ["a\ufffd"]),
    ],
)
def test_extracts_visible_text_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)[1]] == texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    page = f"<html><head><title>Tides &amp; towns</title></head><body>{layout.format(**HTML_FRAGMENTS)}"
    assert extract_main_text_batch([page.encode()], model) == [
        "\n".join(MAIN_TEXT_LINES)
    ]


@pytest.mark.parametrize(
    "markup",
    [
        "<h2 id=social-life>Social life</h2>",
        "<h2><a href=#second>Social life</a></h2>",
        "<pre><code><span class=comment>Social life</span></code></pre>",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(model, markup):
    page = "<nav>{links}</nav><article>{h}{a}{part}{b}</article>".format(
        part=markup, **HTML_FRAGMENTS
    )
    assert extract_main_text_batch([page.encode()], model) == [
        "\n".join([*MAIN_TEXT_LINES[:3], "Social life", MAIN_TEXT_LINES[3]])
    ]


def test_precision_and_recall_on_held_out_synthetic_pages(model):
    pages, expected_texts = zip(*map(composed_page, range(10_000, 10_300)))
    actual_texts = extract_main_text_batch([*map(str.encode, pages)], model)
    actual_lines, expected_lines = (
        {(i, line) for i, text in enumerate(texts) for line in text.splitlines()}
        for texts in (actual_texts, expected_texts)
    )
    assert len(actual_lines & expected_lines) > 0.97 * max(
        len(actual_lines), len(expected_lines)
    )


def test_extracts_exact_article_text_from_sample_pages(spark, typical_market, model):
    pages = queries.read_corpus_table(spark, typical_market, "pages")
    for page in extract_main_text(pages, model).collect():
        segments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text.split("\n") == [
            " ".join(html.unescape(s).split()) for s in segments if s
        ]


def test_handles_edge_case_long_deeply_nested_and_duplicate_pages(spark, model):
    text = corpus.make_long_text()
    long_page = "<article><p>" + text.replace("\n", "<p>")
    nested_page = "<article>" + "<div><b>" * 20_000 + UNRELATED_TEXT
    boilerplate_page = "<nav>{links}</nav><footer>{legal}</footer>".format(
        **HTML_FRAGMENTS
    )
    pages = [None, "", "<", boilerplate_page, long_page, nested_page, nested_page]
    assert extract_texts(spark, model, pages)[3:] == [
        "",
        text,
        UNRELATED_TEXT,
        UNRELATED_TEXT,
    ]
    assert extract_texts(spark, model, [None, "", "<p>Hi.", "Bare."]) == [
        "",
        "",
        "Hi.",
        "Bare.",
    ]


def test_handles_empty_tables(spark, model):
    untrained = fit_extractor(
        create_local_dataframe(spark, [(None, "x")], "html string, main_text string")
    )
    assert extract_texts(spark, untrained, [f"<p>{UNRELATED_TEXT}"]) == [""]
    assert extract_texts(spark, model, []) == []


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(
        {"a": 0, "b": 1, "c": 2}, rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    )
    sequences = [["ab", "c", "", "bc"], [], ["a"], ["c", "abc", "b", "a", "a"]]
    marginals = []
    transitions = np.zeros((3, 3))
    best_paths = []
    for items in sequences:
        emissions = [
            crf.emissions[[*map(crf.vocabulary.get, item)]].sum(axis=0)
            for item in items
        ]
        paths = [*product(range(3), repeat=len(items))]
        transition_scores = [
            sum(crf.transitions[step] for step in pairwise(path)) for path in paths
        ]
        weights = np.exp(
            np.add(
                transition_scores,
                [sum(map(np.take, emissions, path)) for path in paths],
            )
        )
        best_paths.append(list(paths[weights.argmax()]))
        marginals.append(np.zeros((len(items), 3)))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[-1] += probability * np.eye(3)[list(path)]
            for step in pairwise(path):
                transitions[step] += probability
    assert [states.tolist() for states in crf.decode(sequences)] == best_paths
    actual = crf.expectations(SequenceBatch(sequences, crf.vocabulary))
    np.testing.assert_allclose(actual[0], np.vstack(marginals))
    np.testing.assert_allclose(actual[1], transitions)
