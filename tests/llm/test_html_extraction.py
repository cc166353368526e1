"""All sites, articles and reader comments in these tests are synthetic."""

import html
import re

import pytest

from cohort_release.llm import html_extraction
from cohort_release.llm.dom import parse
from cohort_release.llm.html_extraction import extract_main_texts
from cohort_release.llm.queries import page_articles
from cohort_release.llm.wrappers import main_texts
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, make_df, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOTICE = generate_text(-1, 150)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<footer>{teaser}</footer></article><section id=comments>{comments}</section></main><aside>{teaser}</aside>",
    "named": '<form><div class="page has-sidebar"><div class=topNav>{menu}</div><div class=post><h1>{title}</h1>'
    "<div class=ad-slot>{teaser}</div><div class=text>{body}</div></div><div class=sidebar>{teaser}</div></div></form>",
    "anonymous": "<div>{menu}</div>{optional}<div>{notice}</div><div><h1>{title}</h1>{body}<div>Share this!</div></div>"
    "<div>{comments}</div><div>{teaser}</div>",
    "opaque": "<div class=xa><h1>Site</h1>{menu}</div><div class=xb><div class=xc><h1>{title}</h1></div>"
    "<div class=xd>{body}</div><div class=xe><h3>Replies</h3>{comments}</div></div><p class=xf>{notice}</p>",
    "table": "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{teaser}</table><div>{notice}</div>",
    "rows": "<table><tr><td>Site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}<tr><td>{notice}</table>",
    "flat": "<ul>{menu}</ul><h1>{title}</h1>{body}<div>{teaser}</div><div>{notice}</div>",
    "untitled": "<form><div id=content><h2 id=social-news>{title}</h2>{body}</div><div><p>{teaser}</div></form>",
    "nested": "<div>{menu}</div><article><h1>{title}</h1>{body}<div class=xe>{comments}</div></article>{notice}",
}


def make_page(layout, seed):
    title = generate_text(seed, 5)
    paragraphs = [generate_text(100 * seed + n, 40) for n in range(1, 2 + seed % 5)]
    comments = (
        f"<div class=xr><h4>{generate_text(n, 1)}</h4><p>{generate_text(seed + n, 50)}</p></div>"
        for n in range(seed % 7)
    )
    markup = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f"<li><a href=/>{word}</a>" for word in generate_text(seed + 500, 6).split()
        ),
        teaser=generate_text(seed + 600, 12),
        notice=NOTICE,
        optional="<div>Breaking news!</div>" * (seed % 3 == 1),
        comments="".join(comments),
    )
    return f"<html><head><title>{title}</title></head><body>{markup}", "\n".join(
        [title, *paragraphs]
    )


def parse_and_extract(pages):
    return main_texts([parse(markup) for markup in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [4, 30])
def test_infers_template_from_site_pages(layout, count):
    pages, articles = zip(*(make_page(layout, seed) for seed in range(1, count + 1)))
    assert parse_and_extract(pages) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named", "untitled"])
@pytest.mark.parametrize("copies", [1, 9])
def test_single_distinct_page_falls_back_to_markup_heuristics(layout, copies):
    markup, article = make_page(layout, 6)
    assert parse_and_extract([markup] * copies) == [article] * copies


def test_extracts_same_text_from_different_layouts():
    assert parse_and_extract(["<div><p>same</div>", "<section><p>same</section>"]) == [
        "same",
        "same",
    ]


def test_article_revisions_are_not_treated_as_boilerplate():
    shared_paragraphs = [generate_text(n, 40) for n in range(5)]
    articles = [["Title", *shared_paragraphs, f"edit {n}"] for n in range(12)]
    pages = [
        f"<div><h1>{title}</h1><p>{'<p>'.join(body)}</div>" for title, *body in articles
    ]
    assert parse_and_extract(pages) == ["\n".join(article) for article in articles]


def test_removes_sitewide_paragraph_but_keeps_frequent_paragraph():
    articles = [
        [generate_text(n, 4), generate_text(n + 50, 40), *["A common line."] * (n % 2)]
        for n in range(12)
    ]
    pages = [
        f"<article><h1>{title}</h1><p>{'<p>'.join(body)}<p>Subscribe!</article>"
        for title, *body in articles
    ]
    assert parse_and_extract(pages) == ["\n".join(article) for article in articles]


def test_removes_rotating_ads_and_returns_empty_text_without_article():
    articles = [
        [generate_text(n, 4), generate_text(n + 50, 40), generate_text(n + 100, 40)]
        for n in range(20)
    ]
    pages = [
        f"<div class=xa><h1>{title}</h1><p>{first}<div class=xb>Buy {n % 7}!</div><p>{second}</div><div>Tip {n}</div>"
        for n, (title, first, second) in enumerate(articles)
    ]
    assert parse_and_extract([*pages, "<div>Another tip</div>"]) == [
        *map("\n".join, articles),
        "",
    ]


PARAGRAPH_TEMPLATES = [
    "<p class=xp>{}</p>",
    "<div class=xp>{}</div>",
    "<div>{}</div>",
    "<p>{}</p>",
]


def make_article(seed, num_paragraphs):
    return [
        generate_text(seed, 5),
        *(generate_text(1000 * (seed + 1) + n, 30) for n in range(num_paragraphs)),
    ]


def make_article_page(blocks, visit_id, paragraph_template=PARAGRAPH_TEMPLATES[0]):
    body = "".join(map(paragraph_template.format, blocks[1:]))
    return f"<div class=xt>Visit {visit_id}</div><article><h1>{blocks[0]}</h1>{body}</article><div class=xn>{NOTICE}</div>"


@pytest.mark.parametrize("paragraph", PARAGRAPH_TEMPLATES)
@pytest.mark.parametrize(
    ("copied", "copies", "unique"), [(3, 2, 0), (1, 21, 43), (1, 58, 6), (1, 2, 0)]
)
def test_near_duplicates_count_once_in_template_inference(
    paragraph, copied, copies, unique
):
    articles = [make_article(n, 50) for n in range(copied)] * copies + [
        make_article(10 + n, 10) for n in range(unique)
    ]
    pages = [
        make_article_page(article, visit_id, paragraph)
        for visit_id, article in enumerate(articles)
    ]
    assert parse_and_extract(pages) == ["\n".join(article) for article in articles]


def test_largest_text_slot_is_not_treated_as_rotating_boilerplate():
    articles = [
        [
            generate_text(n, 5),
            *(generate_text(100 + (n + step) % 12, 30) for step in (0, 1, 3)),
        ]
        for n in range(12)
    ]
    assert parse_and_extract(
        make_article_page(article, n) for n, article in enumerate(articles)
    ) == ["\n".join(article) for article in articles]


def test_keeps_unique_text_in_rotating_slot():
    slot_texts = ["A correction.", *(f"Buy {n % 3}!" for n in range(11))]
    articles = [make_article(n, 2) for n in range(12)]
    pages = [
        make_article_page(article, 0).replace("</h1>", f"</h1><div>{slot_text}</div>")
        for article, slot_text in zip(articles, slot_texts)
    ]
    articles[0].insert(1, slot_texts[0])
    assert parse_and_extract(pages) == ["\n".join(article) for article in articles]


def number_to_word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number)) + "q"


@pytest.mark.parametrize("count", [1, 8])
@pytest.mark.parametrize("prefix", ["", "topic-"])
def test_keeps_many_sections_with_distinct_ids(count, prefix):
    articles = [
        {
            prefix + number_to_word(n): generate_text(n, 30)
            for n in range(100 * page_index, 100 * page_index + 100)
        }
        for page_index in range(count)
    ]
    articles[0]["post-install"] = generate_text(-2, 30)
    pages = [
        "<main>"
        + "".join(
            f"<section id={section_id}><p>{article[section_id]}</section>"
            for section_id in article
        )
        for article in articles
    ]
    assert parse_and_extract(pages) == [
        "\n".join(article.values()) for article in articles
    ]


def test_removes_comments_after_many_plain_div_paragraphs():
    paragraphs = [generate_text(n, 30) for n in range(40)]
    comments = "".join(
        f"<div class=xr><h4>{generate_text(n, 1)}</h4><p>{generate_text(n + 50, 20)}</div>"
        for n in range(3)
    )
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    assert parse_and_extract([f"<main>{body}<div>{comments}</div></main>"]) == [
        "\n".join(paragraphs)
    ]


def test_aligns_wide_dom_trees_of_different_sizes():
    articles = [
        [f"Line {n} of {num_lines}." for n in range(num_lines)]
        for num_lines in (5000, 35, 4000, 3)
    ]
    notice = f"</div><div class=xn>{NOTICE}</div><div>"
    pages = [
        f"<main><div>{'</div><div>'.join(article[:-1])}{notice}{article[-1]}</div></main>"
        for article in articles
    ]
    assert parse_and_extract(pages) == ["\n".join(article) for article in articles]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&amp;b&nbsp;&#233;\n\t<b>c</b>d &lt;p&gt; &amp;lt; </p><p> </p><p>e",
            "a&b é cd <p> &lt;\ne",
        ),
        (
            '<script>"</p>x"</script><style>p{}</style><!-- no --><p><b>one<br><p>two</b></p></div></i>',
            "one\ntwo",
        ),
        (
            "<article><h1>t</h1><p>a<ul><li>b<li>c</ul>d<h2>e</h2><p>f</article>",
            "t\na\nb\nc\nd\ne\nf",
        ),
        (
            "<p>a<span hidden>x</span> <a href=/>link</a> in a sentence<button>y</button>",
            "a link in a sentence",
        ),
        ("<pre>a = 1 <span class=comment># one</span></pre>", "a = 1 # one"),
        ("<![if gone]><![weird[ x ]]>plain < text", "plain < text"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "".join(f"<div>{n}</div>" for n in range(5000)),
            "\n".join(map(str, range(5000))),
        ),
    ],
    ids=[
        "references",
        "broken",
        "order",
        "inline",
        "code",
        "declarations",
        "deep",
        "wide",
    ],
)
def test_parses_malformed_and_edge_case_markup(markup, text):
    assert parse_and_extract([markup]) == [text]


def test_handles_skewed_hosts_and_edge_case_rows(spark, any_split):
    cases = [
        (
            n,
            f"https://User@{'Hot' if n % 2 else 'hot'}.example:80/{n}",
            *make_page("opaque", n),
        )
        for n in range(1, 60)
    ]
    cases += [
        (n, f"http://small.example?page={n}", *make_page("flat", n))
        for n in range(60, 64)
    ]
    long_text = generate_text(1, 100_000)
    cases += [
        (70, None, "<p>a", "a"),
        (71, "", None, ""),
        (None, "x", "", ""),
        (72, "//y", long_text, long_text),
        cases[0],
    ]
    result_df = extract_main_texts(
        with_conflicting_columns(
            make_df(spark, PAGE_SCHEMA, [case[:3] for case in cases])
        )
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert collect_tuples(extract_main_texts(make_df(spark, PAGE_SCHEMA, []))) == []


def assert_extracted_articles(spark, pages, articles):
    result_df = extract_main_texts(
        make_df(
            spark,
            PAGE_SCHEMA,
            [(n, "//one.example", page) for n, page in enumerate(pages)],
        )
    )
    assert_same_rows(result_df.drop("url"), list(enumerate(map("\n".join, articles))))


def test_removes_boilerplate_with_small_page_groups(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "GROUP_BYTES", 4000)
    articles = [make_article(n, 3) for n in range(20)]
    pages = [
        make_article_page([*article, "Subscribe!"], n, "<p>{}</p>")
        for n, article in enumerate(articles)
    ]
    assert_extracted_articles(spark, pages, articles)


def test_removes_many_distinct_ads_and_keeps_near_duplicates_across_groups(spark):
    articles = [make_article(n, 3) for n in range(600)] * 2
    pages = [
        make_article_page(article, n, "<div>{}</div>").replace(
            "</h1>", f"</h1><div class=xb>Buy {n % 199}!</div>"
        )
        for n, article in enumerate(articles)
    ]
    assert_extracted_articles(spark, pages, articles)


def test_matches_reference_on_medium_dataset(spark, medium):
    expected = []
    for row in medium.rows("pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((row.page_id, row.url, text, len(text)))
    assert_same_rows(page_articles(spark, medium.folder), expected)
