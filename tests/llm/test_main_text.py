import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowatt.llm.main_text import (
    TokenWeights,
    find_max_score_span,
    extract_main_text,
    fit_token_weights,
)
from morrowatt.llm.queries import page_main_texts, read_table
from tests.llm.support import (
    make_prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

ONE = make_prose(40, 1)
TWO = make_prose(30, 2)
NOISE = make_prose(90, 3)
NAV_MENU_HTML = "<ul>" + "<li><a href='/x'>Home page</a>" * 6 + "</ul>"


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_token_weights(read_table(spark, sample_dir, "pages"), sample_pages=100)


@given(st.lists(st.integers(-5, 5), max_size=14))
def test_max_score_span_matches_brute_force(scores):
    start, end = find_max_score_span(scores)
    span_sums = (sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1))
    assert sum(scores[start:end]) == max(span_sums)


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight < 0) == is_tag for (_, is_tag, _), weight in weights.learned.items()
    )
    assert (
        weights.learned["article", False, "p"]
        > 100 * weights.learned["furniture", False, "a"]
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_MENU_HTML}</div><div><p>{ONE}<p>{TWO}</div><div>{NAV_MENU_HTML}</div><div>All rights kept</div>",
        f"<table><tr><td>{NAV_MENU_HTML}<td>{ONE}<br>{TWO}<td>{NAV_MENU_HTML}</table>",
        f"<article><p>{ONE}</p><div class='ad-slot'>{NAV_MENU_HTML}{NOISE}</div><p>{TWO}</p></article>",
        f"<div><div>{ONE}</div><form><label>Mail<input></label></form><div>{TWO}</div></div>",
        f"<article><p>{ONE}<p>{TWO}<section id=comments><article>{NOISE}</article></section>",
        f"<body class='has-sidebar'><aside>{NOISE}</aside><main><p>{ONE}<p>{TWO}</main>Bye now",
        f"<form><div class=cookieNotice>{NOISE}</div><article><p>{ONE}<p>{TWO}</article></form>",
        f"<article>Teaser</article><ARTICLE><P title='a>b'>{ONE}<!-- <p>no --><P>{TWO}</ARTICLE>",
        f"<title>{NOISE}</title><p>{ONE}<script>a='</p>{NOISE}'</script><p>{TWO}<style>{NOISE}",
    ],
)
def test_extracts_main_text_from_unseen_layouts(weights, page):
    assert weights.extract(page) == TokenWeights().extract(page) == f"{ONE}\n{TWO}"


def test_decodes_html_entities_and_normalizes_whitespace(weights):
    page = "<article><h1> a &amp;amp; b </h1><p>un<b>bro</b>ken\n\t&lt;p&gt; &#233;&#x41; 1 < 2</p>"
    assert weights.extract(page) == "a &amp; b\nunbroken <p> éA 1 < 2"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <a <article <nav <!-- = ' \" &# 9 x /".split() + [" "]
        )
    )
)
def test_malformed_html_produces_trimmed_lines(parts):
    text = TokenWeights().extract("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("unit", ["<b>", "<a x='", "<", "</i>", "<script ", "9"])
def test_pathological_html_is_parsed_in_linear_time(unit):
    assert TokenWeights().extract(f"<p>{ONE}</p>&#" + unit * 100_000).startswith(ONE)


def test_supervised_weights_outperform_defaults_on_ambiguous_markup(spark):
    def make_labelled_page(seed):
        rng = random.Random(seed)
        lines = [make_prose(rng.randint(4, 30), 100 * seed + line) for line in range(4)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            f"<p>{make_prose(25, -seed)}</p>{body}<p>{make_prose(25, seed)}</p>",
            "\n".join(lines),
        )

    labelled_df = make_df(
        spark,
        "html string, main string",
        [*map(make_labelled_page, range(1, 60)), (None, None)],
    )
    fitted_weights = fit_token_weights(labelled_df, "main")
    held_out = list(map(make_labelled_page, range(100, 120)))
    assert all(fitted_weights.extract(markup) == text for markup, text in held_out)
    assert not any(TokenWeights().extract(markup) == text for markup, text in held_out)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, markup in collect_sorted_tuples(
        read_table(spark, sample_dir, "pages")
    ):
        article = (
            markup.partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(page_main_texts(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_html = f"<p>{ONE}" * 10_000
    cases = [
        (0, None),
        (1, ""),
        (2, f"<nav>{NAV_MENU_HTML}</nav>"),
        (3, "bare"),
        (3, "bare"),
        (4, long_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string", cases), "text", "truth"
    )
    untrained_weights = fit_token_weights(pages_df.limit(0))
    texts = [
        text
        for _, text in collect_sorted_tuples(
            extract_main_text(pages_df, untrained_weights), "page_id", "text"
        )
    ]
    assert texts == ["", "", "", "bare", "bare", "\n".join([ONE] * 10_000)]
    assert extract_main_text(pages_df.limit(0), untrained_weights).isEmpty()
