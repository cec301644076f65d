"""Tests for HTML parsing, exact tree inference, and main text extraction trained on a few labelled pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.llm.dom import parse_page
from ledgerstar.llm.main_text import extract_main_text, train_main_text
from ledgerstar.llm.optimise import minimise
from ledgerstar.llm.tree_model import Forest, compute_marginals
from ledgerstar.session import create_local_df
from tests.helpers import plan_of, rows
from tests.llm.helpers import generate_text, with_clashing_columns

MARKUP = "<p>,</p>,<div>,</div>,<li>,<td>,</table>,<a href=x>,</a>,<script>,<!--,-->,<![x]>,&#0;,&,<,x".split(
    ","
)


def page(seed: int, is_labelled: bool = False) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page that uses either semantic tags or class names."""
    rng = random.Random(seed)
    main_label, boilerplate_label = (
        f' data-main="{label}"' * is_labelled for label in ("yes", "no")
    )
    headline, *paragraphs = (
        generate_text(rng, rng.choice((1, 6, 40))) for _ in range(rng.randint(2, 7))
    )

    def render_section(name: str, inner: str, label: str = "") -> str:
        is_semantic = seed % 2 and name in ("nav", "article", "aside", "footer")
        return (
            f"<{name}{label}>{inner}</{name}>"
            if is_semantic
            else f'<div class="{name}"{label}>{inner}</div>'
        )

    def render_boilerplate(name: str, label: str = "") -> str:
        return render_section(
            name,
            "".join(f"<p>{generate_text(rng, 30)}." for _ in range(rng.randint(1, 3))),
            label,
        )

    article = (
        f"<h1>{headline}</h1>{render_boilerplate('ad', boilerplate_label)}"
        + "".join(f"<p>{text}" for text in paragraphs)
    )
    body = (
        render_section("nav", '<li><a href="/">Home</a>' * 4)
        + render_boilerplate("cookie-notice")
        + render_section("article", article, main_label)
    )
    body += (
        render_boilerplate("comments")
        + render_boilerplate("aside")
        + render_boilerplate("footer")
    )
    return f"<title>{headline}</title>{body}", " ".join((headline, *paragraphs))


@pytest.fixture(scope="module")
def model(spark):
    labelled_pages = [
        (None,),
        *((page(seed, is_labelled=True)[0],) for seed in range(60)),
    ]
    return train_main_text(
        create_local_df(spark, labelled_pages, "html string"), max_pages=50
    )


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", [("p", "a bc d e"), ("p", "f")]),
        ("&lt;p&gt; &amp;amp; &#x1F3E6;&eacute;&nbsp;!", [("body", "<p> &amp; 🏦é !")]),
        (
            '<title>t</title><style>p{}</style><script>"</p>"</script>a<!-- <p>b -->c',
            [("body", "ac")],
        ),
        (
            '<div>a<i hidden>b<i>c</i>d</i>e<p style="display: none">f</div>g',
            [("div", "ae"), ("body", "g")],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul>",
            [("li", "a"), ("li", "b"), ("li", "c"), ("li", "d")],
        ),
        (
            "<table><tr><td>a<td>b<tr><th>c</table></div>d",
            [("td", "a"), ("td", "b"), ("th", "c"), ("body", "d")],
        ),
        ('<p title="a>b">1 < 2<![if x]>&#' + "9" * 5_000, [("p", "1 < 2")]),
    ],
    ids=["inline", "references", "unseen", "hidden", "lists", "tables", "broken"],
)
def test_parses_text_runs_and_parent_tags(html, runs):
    nodes = parse_page(html).nodes
    assert [(nodes[node.parent].tag, node.text) for node in nodes if node.text] == runs


def test_text_run_inherits_inline_class_names_only_when_fully_wrapped():
    nodes = parse_page(
        '<p> <b class="ad">all <i>of it</i></b> <p><b class="ad">part</b> of it'
    ).nodes
    assert [(node.text, node.names) for node in nodes if node.text] == [
        ("all of it", "ad"),
        ("part of it", ""),
    ]


def test_marginals_match_brute_force_enumeration():
    parents = np.array([0, 0, 1, 1, 0, 5, 5, 6, 8])
    depths = np.array([0, 1, 2, 2, 1, 0, 1, 2, 0])
    potentials = np.random.default_rng(0).normal(scale=2, size=(2, 9))
    expected = np.zeros((2, 9))
    total_weight = 0
    for labels in map(np.array, product((0, 1), repeat=9)):
        active_indices = np.where(depths, labels[parents], 1)[
            labels == 1
        ], np.flatnonzero(labels)
        weight = np.exp(potentials[active_indices].sum())
        expected[active_indices] += weight
        total_weight += weight
    marginals, log_partition = compute_marginals(Forest(parents, depths), potentials)
    assert np.allclose(marginals, expected / total_weight) and np.isclose(
        log_partition, np.log(total_weight)
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        8,
        tolerance=1e-12,
    )
    assert np.allclose(solution, optimum, atol=1e-4)


def test_extracts_exact_article_text_from_held_out_pages(spark, model):
    pages_df = create_local_df(
        spark, [page(seed) for seed in range(100, 200)], "html string, expected string"
    )
    extracted_df = extract_main_text(pages_df, model)
    assert all(
        row.text == row.expected and row.n_chars == len(row.text)
        for row in extracted_df.collect()
    )
    assert "Exchange" not in plan_of(extracted_df)


def test_extraction_ignores_training_labels_in_page(model):
    html, text = page(300, is_labelled=True)
    assert list(
        model.main_texts([html.replace('"no"', '"yes"').replace('"yes"', '"no"', 1)])
    ) == [text]


@pytest.mark.parametrize(
    "wrapper",
    ['<div class="c3ad9f tag-ads">', '<div id="sidebar-layout">', "<form>", "<header>"],
)
def test_extracts_article_inside_boilerplate_like_wrapper(model, wrapper):
    html = f"{wrapper}<article><h1>Onst</h1><p>{'Theing ander. ' * 30}</article>"
    assert list(model.main_texts([html])) == ["Onst" + " Theing ander." * 30]


def test_handles_null_empty_long_and_deeply_nested_pages(spark, model):
    long_page = (
        "<article>"
        + "<p>So it goes 🏦." * 15_000
        + '</article><div id="comments">'
        + "<p>Not so, I say." * 20_000
    )
    pages = [
        (None,),
        (None,),
        ("",),
        ("<nav><a href=x>Home</a></nav>",),
        (long_page,),
        ("<div>" * 5_000,),
    ]
    df = with_clashing_columns(
        create_local_df(spark, pages, "html string, text int, n_chars string")
    )
    expected = " ".join(["So it goes 🏦."] * 15_000)
    assert rows(extract_main_text(df, model), "text", "n_chars") == [("", 0)] * 5 + [
        (expected, len(expected))
    ]
    assert rows(extract_main_text(df.limit(0), model)) == []


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MARKUP) | st.text(max_size=3)).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(model, html):
    (text,) = model.main_texts([html])
    assert text == " ".join(text.split())


def test_training_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError):
        train_main_text(create_local_df(spark, [], "html string"))
