"""Tests for article extraction on sites with known content. All sites and texts are synthetic."""

import random

import pytest

from civiclake.llm.html_extraction import infer_templates, extract_articles
from civiclake.llm.html_outline import Outline
from civiclake.session import create_small_df
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

MENU = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'
BOILERPLATE_TEXT = generate_text(1000, 200)

# Layouts whose sections are identified by semantic tags or class names.
LABELLED_LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>"
        '</header>{body}<div class="ad-slot">{advert}</div><footer>Share this</footer></article>'
        '<section id="comments">{comments}</section></main><aside>{small_print}</aside>'
    ),
    "classes": (
        '<form><div class="page has-sidebar"><div class="topMenu">{menu}</div><div class="post">'
        '<h1>{title}</h1><div class="entry">{body}</div></div><div class="comments">{comments}'
        '</div><div class="sidebar">{advert}<p>{small_print}</div></div></form>'
    ),
}
# Layouts where the article can only be separated from boilerplate by comparing pages.
UNLABELLED_LAYOUTS = {
    "divisions": (
        '<div class="c1">{menu}</div><div class="c2">{advert}</div><div class="c3"><h2>{title}</h2>'
        '{body}<p class="c4">Follow us for more.</p></div><div class="c5">{comments}</div>'
        '<div class="c6"><p>{small_print}</p></div>'
    ),
    "table": (
        "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{small_print}<p>{advert}</table>"
        "<div>{comments}</div>"
    ),
}


def generate_site_pages(
    name: str, layout: str, num_pages: int
) -> list[tuple[str, str, str]]:
    """Return (url, html, article) tuples; every fifth article is shorter than its comments."""
    rng, pages = random.Random(name), []

    def random_text(num_words: int) -> str:
        return generate_text(rng.randrange(10**9), num_words)

    for index in range(num_pages):
        title, is_short = random_text(5), index % 5 == 4
        paragraphs = (
            [random_text(3)]
            if is_short
            else [random_text(40) for _ in range(rng.randint(2, 6))]
        )
        comments = [random_text(30) for _ in range(rng.randint(is_short, 3))]
        body = layout.format(
            menu=MENU,
            title=title,
            body="".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs),
            advert=random_text(10),
            comments="".join(
                f'<div class="c7"><p>{comment}</p></div>' for comment in comments
            ),
            small_print=BOILERPLATE_TEXT,
        )
        html = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
        pages.append(
            (f"https://{name}.invalid/{index}", html, " ".join([title, *paragraphs]))
        )
    return pages


def make_pages_df(spark, rows):
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df.repartition(3))


def test_extracts_exact_article_text_from_all_layouts(scattered):
    pages = [
        page
        for name, layout in (LABELLED_LAYOUTS | UNLABELLED_LAYOUTS).items()
        for page in generate_site_pages(name, layout, 20)
    ]
    pages += [
        generate_site_pages(f"lone-{name}", layout, 5)[4]
        for name, layout in LABELLED_LAYOUTS.items()
    ]
    pages += generate_site_pages("mirror", LABELLED_LAYOUTS["semantic"], 1) * 6
    articles_df = extract_articles(
        make_pages_df(scattered, [(n, *page[:2]) for n, page in enumerate(pages)])
    )
    assert sort_rows(articles_df["url", "text"].collect()) == sort_rows(
        (url, text) for url, _, text in pages
    )


def test_template_has_nested_classes_and_applies_to_unseen_pages(spark):
    *train_pages, unseen_page = generate_site_pages(
        "news", UNLABELLED_LAYOUTS["divisions"], 15
    )
    templates_df = infer_templates(
        make_pages_df(spark, [(n, *page[:2]) for n, page in enumerate(train_pages)])
    )
    (template,) = templates_df.collect()
    outline = Outline(unseen_page[1])
    roles = {element.name: element.role for element in outline.elements}
    by_first_token = {
        token_class.tokens[0]: token_class for token_class in template.classes
    }
    page = by_first_token[0]
    comment = by_first_token[roles["div.c7"]]
    assert (page.parent, page.pages, comment.parent) == (None, 14, page["class"])
    boilerplate = [
        block.text
        for block in outline.blocks
        if outline.tokens[block.position] in page.tokens
    ]
    assert boilerplate == ["Home", "About us", "Follow us for more.", BOILERPLATE_TEXT]
    assert template.article_slots == [roles["div.c3"]]
    assert (
        extract_articles(make_pages_df(spark, [(1, *unseen_page[:2])]), templates_df)
        .first()
        .text
        == unseen_page[2]
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a<B>b</b><br>c\n\t d<p>&lt;e&gt; &amp;amp; &#x1F600;",
            ["ab c d", "<e> &amp; 😀"],
        ),
        ('<script>x = "</p>"</script><!-- <p>no --><p title="a>b">1 < 2', ["1 < 2"]),
        ("<ul><li>a<li>b</ul></div>c<style>p {}", ["a", "b", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ('<p>cut <a href="x', ["cut"]),
    ],
    ids=["inline", "raw", "unclosed", "deep", "cut"],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in Outline(html).blocks] == blocks


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        ((1, "https://a.invalid/", None), ""),
        ((2, "https://a.invalid/", ""), ""),
        ((3, None, "bare text"), "bare text"),
        ((3, None, "bare text"), "bare text"),
        (
            (None, "no address", "<nav>menu</nav><article></article><div>other</div>"),
            "",
        ),
        ((4, "", "<div>one</div><div hidden>longer</div>"), "one"),
        ((5, "", "<table><td>tie</td><td>two</td></table>"), "tie"),
        (
            (7, "", "<div class=a><p>in</div><h2>2</h2><div class=a><p>parts</div>"),
            "in 2 parts",
        ),
        (
            (8, "", "<div><p>wrapped</p></div><div><p>singly</p></div>"),
            "wrapped singly",
        ),
        (
            (9, "", "<div class=sidebar-left><article><h1>inside</h1></article></div>"),
            "inside",
        ),
        (
            (6, "https://a.invalid/", "<p>" + long_text.replace(" ba", "<p>ba")),
            long_text,
        ),
    ]
    articles_df = extract_articles(make_pages_df(spark, [row for row, _ in cases]))
    assert sort_rows(articles_df.collect()) == sort_rows(
        (*row[:2], text) for row, text in cases
    )
    assert extract_articles(make_pages_df(spark, [])).collect() == []
