"""Tests for extracting article text from HTML. All pages here are synthetic."""

import html
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from soundshelf.llm import html_text
from soundshelf.llm.html_lines import parse_page
from soundshelf.llm.html_priors import Layout
from soundshelf.llm.html_text import (
    extract_article,
    content_threshold,
    extract_main_text,
    smooth,
)
from soundshelf.llm.queries import page_texts
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_text
from tests.tables import read_rows

_RNG = random.Random(0)
FIRST, SECOND, THIRD, OTHER = (generate_text(_RNG, n) for n in (90, 60, 70, 45))
MENU = "".join(f'<li><a href="/{n}">Item {n}</a></li>' for n in range(8))
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_ARTICLE = "\n\n".join(["Title", FIRST, "Part two", "Yes.", SECOND, "End."])
READER_COMMENT = (
    f'<div><div><a href="/u">Reader</a> <i>today</i></div><p>{OTHER}</p></div>'
)

LAYOUTS = {
    "semantic elements": f"""<head><title>Site</title><style>p {{}}</style></head>
        <header><h1>Site</h1><p>{OTHER}</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Title</h1></header>{BODY}<footer>Filed under x</footer></article>
        <aside><p>{OTHER}</p></aside></main><form><label>{OTHER}</label></form>
        <footer>{OTHER}</footer><script>document.write("<p>{OTHER}</p>")</script>""",
    "named divisions": f"""<body class="has-sidebar"><div id="cookie-notice">{OTHER}</div>
        <div class="page with-sidebar"><div class="mainNav"><ul>{MENU}</ul></div>
        <div class="post"><h1>Title</h1><div class="entry">{BODY}</div></div>
        <div id="comments">{READER_COMMENT * 20}</div><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "nameless divisions": f"""<div class="a1"><ul>{MENU}</ul></div>
        <div class="a2">Buy now and save more</div><div class="a3"><h1>Title</h1>{BODY}</div>
        <div class="a4">{READER_COMMENT * 2}</div><div class="a5"><ul>{MENU}</ul>All rights kept</div>""",
    "many nameless comments": f"""<div><ul>{MENU}</ul></div><div><h1>Title</h1>{BODY}</div>
        <div><h3>Replies</h3>{READER_COMMENT * 12}</div><div>All rights kept</div>""",
    "a layout table": f"""<table><tr><td><ul>{MENU}</ul><td><h1>Title</h1>{BODY}
        <tr><td><a href="/">Home</a> | <a href="/about">About us</a> (c) Site</table>""",
    "adverts and hidden text inside": f"""<article><h1>Title</h1><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><h2>Part two</h2><p hidden>{OTHER}</p><p>Yes.</p>
        <!-- {OTHER} --><p>{SECOND}<span style="display: none">x<span>y</span>z</span></p>
        <p>End.<button>Like</button></p><ul>{MENU}</ul>
        <section class="comment-list"><article><p>{OTHER}</p></article></section></article>""",
    "sections": f"""<ul>{MENU}</ul><h1>Title</h1><section><p>{FIRST}</p></section>
        <section><h2>Part two</h2><p>Yes.</p><p>{SECOND}</p></section>
        <section><p>End.</p></section><div><ul>{MENU}</ul></div>""",
    "a division for each paragraph": f"""<div><ul>{MENU}</ul></div><div class="story">
        <h1>Title</h1>{re.sub("<(/?)p>", r"<\1div>", BODY)}</div><div>All rights kept</div>""",
    "one form around everything": f"""<form><div><ul>{MENU}</ul></div>
        <div><h1>Title</h1>{BODY}</div><footer>{OTHER}</footer></form>""",
    "a wrapper named after its sidebar": f"""<div class="page sidebar-right">
        <div><h1>Title</h1>{BODY}</div><div class="sidebar"><p>{OTHER * 9}</p></div></div>""",
    "a long nameless box beside a declared article": f"""<div><p>{OTHER * 9}</p></div>
        <main><header><h1>Title</h1></header><div>{BODY}</div></main>""",
    "a title in the header of a post": f"""<div class="site-header"><h1>Site</h1></div>
        <ul>{MENU}</ul><div class="post"><header class="entry-header"><h1>Title</h1></header>
        <div class="entry-content">{BODY}</div><div class="entry-footer">{OTHER}</div></div>""",
    "a wrapper named after the state of its menu": f"""<div class="page menu-open">
        <div class="header"><h1>Site</h1><p>{OTHER}</p></div><nav>{MENU}</nav>
        <div><h1>Title</h1>{BODY}</div><div id="comments">{READER_COMMENT * 20}</div></div>Top""",
    "an article that allows comments": f"""<header><h1>Site</h1><p>{OTHER * 9}</p></header>
        <article class="post comments-open"><h1>Title</h1>{BODY}</article>""",
    "missing end tags": f"""<nav><ul><li><a href="/">Home<li><a href="/b">More</nav></div></p>
        <article><h1>Title</h1><p><b>{FIRST}<br><h2>Part two</h2><p>Yes.<p>{SECOND}<p>End.""",
    "sections whose ids sound like furniture": f"""<article><h1>Title</h1>
        <section id="social-history"><p>{FIRST}</p></section><section id="discussion">
        <h2><span id="Binary_search">Part two</span></h2><p>Yes.</p><p>{SECOND}</p></section>
        <section id="navigation"><p>End.</p></section></article>""",
    "two parts of a main element": f"""<ul>{MENU}</ul><main><div class="part1"><h1>Title</h1>
        <p>{FIRST}</p></div><div class="part2">{BODY[BODY.index("<h2>") :]}</div></main>""",
    "two parts among scraps": f"""<ul>{MENU}</ul><div class="top"><p>Sale ends today</p></div>
        <div class="part1"><h2>Title</h2><p>{FIRST}</p></div>
        <div class="part2">{BODY[BODY.index("<h2>") :]}</div>
        <div class="last"><p>Printed from Site</p><p>All rights kept</p></div>""",
    "a table at the end of a post": f"""<ul>{MENU}</ul><div class="post"><h1>Title</h1>
        {BODY.replace("<p>End.</p>", "<div class='wide'><table><tr><td>End.</table></div>")}
        </div><div class="last">All rights kept</div>""",
    "a lesser title in a wrapper": f"""<div class="content-sidebar-wrap">
        <div><h2>Title</h2>{BODY}</div><div class="sidebar"><p>About us</p></div></div>Top""",
    "a lesser title in a form": f"""<form><ul>{MENU}</ul><div><h2>Title</h2>{BODY}</div>
        <div><p>All rights kept</p></div></form>""",
    "bare links and remarks in an article": f"""<article><h1>Title</h1>
        {BODY.replace("<h2>", f"<h3>Read also</h3><ul>{MENU}</ul><h2>")}
        <p><a href="/1">Up</a> | <a href="/2">Down</a> | <a href="/3">Out</a></p>
        {READER_COMMENT}</article>""",
    "remarks under a heading in an article": f"""<article><h1>Title</h1>{BODY}
        <div><h3>2 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div></article>""",
    "remarks after a bare heading": f"""<article><h1>Title</h1>{BODY}<h3>Comments (2)</h3>
        <div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></article>""",
    "sparse parts around a dense one": f"""<ul>{MENU}</ul><div><div class="a"><h2>Title</h2></div>
        <div class="b">{BODY.replace("<p>End.", '</div><div class="c"><p>End.')}</div></div>
        <div>All rights kept</div>""",
    "facts in heavy markup beside the text": f"""<div><h1>Title</h1>{BODY}</div>
        <div>{"<p><b>Rain</b> <i>12</i> <u>mm</u></p>" * 90}</div>""",
}
# Layouts where only a class name or ID distinguishes a long boilerplate paragraph from the article.
NAME_DEPENDENT_LAYOUTS = {
    "adverts and hidden text inside",
    "a wrapper named after its sidebar",
    "a title in the header of a post",
}
FRAGMENTS = [*"<>/&# x", "<![", "<!--", *re.findall("<.*?>", "".join(LAYOUTS.values()))]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]) == EXPECTED_ARTICLE


def obfuscate_classes_and_ids(page: str) -> str:
    """Reverse every class name and ID so that they give no semantic hints."""
    return re.sub(
        '(class|id)="(.*?)"', lambda match: f'{match[1]}="q{match[2][::-1]}q"', page
    )


def reference_content_regions(page, layout) -> set[int]:
    """Find content regions using plain loops and naive iterative clustering, as a reference."""
    kernel = {offset: math.exp(-offset * offset / 2) for offset in range(-3, 4)}
    lines = list(zip(page.lines, layout.priors, layout.regions))
    densities = []
    for region in set(layout.regions):
        region_lines = [
            (line, prior) for line, prior, line_region in lines if line_region == region
        ]
        values = [
            prior * math.sqrt(line.prose_chars / max(line.tags, 1))
            for line, prior in region_lines
        ]
        for i, (_, prior) in enumerate(region_lines):
            weighted_sum = sum(
                kernel.get(j - i, 0) * value for j, value in enumerate(values)
            )
            densities.append(
                (weighted_sum / sum(kernel.values()) * (prior > 0), prior, region)
            )
    dense_cluster, previous_cluster = [max(densities)], None
    while dense_cluster != previous_cluster:
        centroid = sum(density for density, *_ in dense_cluster) / len(dense_cluster)
        previous_cluster, dense_cluster = dense_cluster, [
            row for row in densities if abs(row[0] - centroid) <= row[0]
        ]
    return {
        region
        for density, prior, region in dense_cluster
        if density > (0.3 if prior < 0.5 else 0)
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_obfuscated_classes_and_ids(layout):
    blocks = extract_article(obfuscate_classes_and_ids(LAYOUTS[layout])).split("\n\n")
    if layout in NAME_DEPENDENT_LAYOUTS:
        blocks = [block for block in blocks if OTHER not in block]
    assert "\n\n".join(blocks) == EXPECTED_ARTICLE


def test_extraction_depends_on_content_threshold(monkeypatch):
    monkeypatch.setattr(html_text, "content_threshold", lambda values: 0.0)
    assert (
        sum(extract_article(page) != EXPECTED_ARTICLE for page in LAYOUTS.values()) >= 8
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, FIRST, OTHER, "Yes.", *LAYOUTS.values()]),
        min_size=1,
    )
)
def test_content_regions_match_reference_implementation(parts):
    for source in ("".join(parts), obfuscate_classes_and_ids("".join(parts))):
        if (page := parse_page(source)).lines:
            layout = Layout(page)
            assert html_text.find_content_regions(
                page, layout
            ) == reference_content_regions(page, layout)


def test_keeps_all_content_regions_including_ties():
    content_divs = "".join(f'<div id="p{n}"><p>{FIRST}</p></div>' for n in range(7))
    page = f'<hr><div id="a"><p>Hi</p></div>{content_divs}<div id="z"><p>Bye</p></div>'
    assert extract_article(page) == "\n\n".join([FIRST] * 7)


@pytest.mark.parametrize(
    "wrapper", ["post comments-open", "page sidebar-left", "fixed-header"]
)
@pytest.mark.parametrize("text", ["Brief.", FIRST * 3])
def test_keeps_article_of_any_length_despite_boilerplate_wrapper_class(wrapper, text):
    page = f'<div class="{wrapper}"><h1>Title</h1><p>{text}</p></div>'
    assert extract_article(page) == f"Title\n\n{text}"


def test_keeps_inline_links_bylines_and_notes():
    citation = 'See <a class="related" href="/r">the 2019 report</a> for details.'
    body_with_byline = f'<div><p>By <a href="/a">Ann</a>, 2021</p><p>{FIRST}</p><p>{citation}</p></div>'
    note = f"<div><p><b>Note</b></p><p>{OTHER}</p></div>"
    blocks = [
        "Title",
        "In brief.",
        "By Ann, 2021",
        FIRST,
        "See the 2019 report for details.",
    ]
    page = (
        f"<article><h1>Title</h1><p>In brief.</p>{body_with_byline}{note * 2}</article>"
    )
    assert extract_article(page) == "\n\n".join([*blocks, *["Note", OTHER] * 2])


def test_keeps_linked_cells_and_dated_entries_within_article():
    cells = "".join(f'<td><a href="/{town}">{town}</a>' for town in ("Aa", "Bb", "Cc"))
    entry = f'<li><p><a href="/w">A work</a> (2019)</p><p>{OTHER}</p></li>'
    page = f"<div><h1>Title</h1><p>{FIRST}</p><table>{cells}</table><ul>{entry * 2}</ul><p>End."
    blocks = ["Title", FIRST, "Aa", "Bb", "Cc", *["A work (2019)", OTHER] * 2, "End."]
    assert extract_article(page) == "\n\n".join(blocks)


@pytest.mark.parametrize("article", ["", "Short."])
def test_excludes_site_header_when_article_has_no_title(article):
    masthead_div = f'<div class="masthead"><h1>Site</h1><p>{OTHER[:300]}</p></div>'
    semantic_header = (
        f'<header><div class="banner"><h1>Site</h1><p>{OTHER * 9}</p></div></header>'
    )
    assert (
        extract_article(f"{masthead_div}{semantic_header}<div><p>{article}</p></div>")
        == article
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = (
        "<p> Fish &amp; ch<b>ip</b>s,\n\t&#163;5 &lt;b&gt;<br>to <a href=x>go</a> </p>"
    )
    assert extract_article(page) == "Fish & chips, £5 <b> to go"
    assert (
        extract_article("one<br> <br>two<ul><li>3<li>4</ul>") == "one\n\ntwo\n\n3\n\n4"
    )


def test_counts_link_characters_and_tags_per_line():
    lines = parse_page(
        '<div><p>plain</p><p><a href="/">two words</a> <i>more</i></p>'
    ).lines
    assert [line[:3] for line in lines] == [("plain", 0, 2), ("two words more", 8, 6)]


def test_prefers_dense_text_over_longer_markup_heavy_text():
    heavy_markup = "".join(
        f"<p><b><i><u>{word}</u></i></b></p>"
        for word in generate_text(_RNG, 400).split()
    )
    assert (
        extract_article(
            f'<div id="a">{heavy_markup}</div><div id="b"><p>{THIRD}</p></div>'
        )
        == THIRD
    )


def test_smoothing_and_threshold_match_known_values():
    assert smooth(np.full(30, 3.0), np.zeros(30), 2.0)[6:-6] == approx(3)
    assert smooth(np.eye(3)[0], np.array([5, 2, 5]), 1.0) == approx(
        [0.399, 0, 0.242], abs=1e-3
    )
    assert smooth(np.eye(15)[7], np.zeros(15), 1.0)[6:9] == approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert content_threshold(np.array([0.2, 0.4, 4, 5, 6, 0.3])) == 2.5


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(parts):
    blocks = extract_article("".join(parts)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize("unit", ["<a ", "<!--", "</x", "<?", '<a b="'])
def test_drops_unterminated_markup_in_linear_time(unit):
    assert extract_article("<p>Fish &amp chips " + unit * 100_000) == "Fish & chips"


def test_decodes_trailing_and_out_of_range_entities():
    assert (
        extract_article(f"&#{'9' * 5000}; R&D &lt") == "\N{REPLACEMENT CHARACTER} R&D <"
    )


def test_handles_null_empty_duplicate_and_huge_pages(spark):
    deeply_nested_page = "<div>" * 20_000 + f"<p>{FIRST}</p>" * 3000
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "bare text",
        "bare text",
        deeply_nested_page,
    ]
    result_df = documents(spark, [(None, page) for page in pages]).select(
        extract_main_text("text")
    )
    assert_same_rows(
        result_df, zip(["", "", "", *pages[3:5], "\n\n".join([FIRST] * 3000)])
    )
    assert documents(spark, []).select(extract_main_text("text")).collect() == []


def test_sample_page_text_matches_article_element(spark, small_dir):
    expected = []
    for page in read_rows(small_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", " ", part)
            for part in re.split("</?(?:p|h1)>", article_html)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_rows(page_texts(spark, small_dir))) == sorted(expected)
