"""Test visible text block extraction and CRF labelling. All pages are synthetic and some are malformed."""

import time
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns, words
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from webcorpus.llm import crf
from webcorpus.llm.html_blocks import Page
from webcorpus.llm.main_text import (
    BlockModel,
    TrainingConfig,
    label_by_markup,
    with_main_text,
)

LABELLED_SCHEMA = "html string, main_text string"


def page(seed, semantic_markup):
    """Generate a page's HTML and article text. Without `semantic_markup`, every section is a plain div."""
    rng = Random(seed)

    def random_text(min_words, max_words):
        return " ".join(words(rng.random(), rng.randint(min_words, max_words)))

    def render_section(start_tag, content):
        return (
            f"<{start_tag}>{content}</{start_tag.split()[0]}>"
            if semantic_markup
            else f"<div>{content}</div>"
        )

    article = [
        random_text(3, 7),
        *(random_text(rng.choice([2, 40]), 70) + "." for _ in range(rng.randint(3, 8))),
    ]
    links = "".join(f'<li><a href="/x">{random_text(1, 3)}</a>' for _ in range(5))
    comments = "".join(
        f"<div><p>{random_text(5, 50)}.</p></div>" for _ in range(rng.randint(0, 3))
    )
    sections = [
        render_section("nav", f"<ul>{links}</ul>"),
        render_section('div class="cookieNotice"', f"<p>{random_text(10, 25)}.</p>"),
        render_section(
            "article", f"<h1>{article[0]}</h1><p>" + "<p>".join(article[1:])
        ),
        render_section("section id=comments", comments),
        render_section("footer", f"&copy; {random_text(4, 9)}."),
    ]
    return (
        f"<title>{article[0]}</title><body class='has-sidebar'>{''.join(sections)}",
        "\n\n".join(article),
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n&nbsp; &amp;lt; &#x1F44D;<P>e", ["a bc d &lt; 👍", "e"]),
        (
            '<script>"</p>x"</script><STYLE>p{}</style><!-- <p>y --><title>t</title>z',
            ["z"],
        ),
        ('<div title="a>b">x<p>y</p>z</span></div>1 < 2', ["x", "y", "z", "1 < 2"]),
        (
            '<p hidden>a</p><p style="display: none">b<p class="not hidden">c<svg><text>d</text></svg><svg/>e',
            ["ce"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>", list("abcde")),
        ('<p>cut <a href="off', ["cut"]),
        ("<![odd]><?pi?>a&#" + "9" * 5000, ["a\ufffd"]),
    ],
)
def test_extracts_visible_text_blocks(html, blocks):
    assert [block.text for block in Page.of(html).blocks] == blocks


def test_regions_are_inherited_except_from_page_wrappers():
    article = "<article><header><h1>Headline</h1><p>byline</header><p>A paragraph that outweighs the rest.</article>"
    html = f"<form><div class=content-sidebar>loose{article}<div id=comments><article>reply</article></form>"
    regions = [block.element.region for block in Page.of(html).blocks]
    assert regions == ["unmarked", "main", "surrounding", "main", "surrounding"]


@pytest.mark.parametrize(
    "repeated", ["<div>x", "<a ", "<!--", "<b>x</i>", "<script>", "<p a='", "<b><p>x"]
)
def test_pathological_pages_parse_in_linear_time(repeated):
    start_time = time.process_time()
    Page.of(repeated * 30_000).features(crf.NUM_FEATURES)
    assert time.process_time() - start_time < 10


def test_viterbi_and_marginals_match_brute_force():
    weights = np.random.default_rng(4).normal(size=crf.NUM_WEIGHTS)
    chain = crf.Chain.of([[1, 2], [3], [], [2, 4, 4], [5], [6]], [0, 1, 1, 2, 1, 2])
    log_potentials = crf.log_potentials(weights, chain)
    scores = {
        labels: np.exp(log_potentials[range(6), (0, *labels[:-1]), labels].sum())
        for labels in product((0, 1), repeat=6)
    }
    assert tuple(crf.viterbi(weights, chain)) == max(scores, key=scores.get)
    expected = np.average(list(scores), axis=0, weights=list(scores.values()))
    assert crf.marginals(weights, chain)[:, :, 1].sum(axis=1) == pytest.approx(expected)


def test_extracts_articles_from_held_out_pages_without_semantic_markup(spark):
    train_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [*(page(seed, False) for seed in range(150)), (None, "x"), ("<p>x", None)],
    )
    model = BlockModel.train(train_df, TrainingConfig(passes=2, pages_per_task=100))
    held_out_df = with_main_text(
        create_df(
            spark, LABELLED_SCHEMA, [page(seed, False) for seed in range(150, 250)]
        ),
        model,
    )
    assert held_out_df.filter("text = main_text").count() >= 95


def test_trains_on_markup_labels_and_handles_edge_case_pages(spark):
    long_article = [
        "Title",
        *(f"Paragraph {i} of a very long article." for i in range(20_000)),
    ]
    rows = [
        *(page(seed, True) for seed in range(60)),
        page(0, True),
        (None, ""),
        ("", ""),
        ("<nav>only</nav>", ""),
    ]
    model = BlockModel.train(
        label_by_markup(create_df(spark, LABELLED_SCHEMA, rows), sample_pages=40),
        TrainingConfig(passes=1),
    )
    rows.append(
        (
            "<article><h1>"
            + long_article[0]
            + "</h1><p>"
            + "<p>".join(long_article[1:]),
            "\n\n".join(long_article),
        )
    )
    result_df = with_main_text(
        with_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, rows), "text", "n_chars"
        ),
        model,
    )
    assert_same_rows(
        result_df.select("text", "n_chars"), [(text, len(text)) for _, text in rows]
    )


def test_empty_training_set(spark):
    model = BlockModel.train(
        label_by_markup(create_df(spark, LABELLED_SCHEMA, [])), TrainingConfig(passes=1)
    )
    assert_same_rows(
        with_main_text(create_df(spark, "html string", [("<p>x",)]), model),
        [("<p>x", "", 0)],
    )
