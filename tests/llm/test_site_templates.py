"""Test text extraction on synthetic pages. CSS class names are arbitrary unless a test targets them."""

import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orbitloom.llm import queries
from orbitloom.llm.html_tree import read_html
from orbitloom.llm.main_content import extract_article_text, find_boilerplate
from orbitloom.llm.site_templates import extract_main_text, learn_templates
from tests.llm.corpus import (
    read_generated_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    create_df,
    get_generated_dataset_dir,
    table_to_rows,
)


def generate_paragraph(seed):
    return " ".join(generate_prose(seed, 30).split())


def text_of(html):
    page = read_html(html)
    return extract_article_text(page, find_boilerplate(page))


def run_text_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )
    return extract_main_text(pages_df, learn_templates(pages_df)).select(
        "page_id", "text"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("plain  text", "plain text"),
        (
            "<p> a <b>b</b>c\n\td<p>e<br>f</P ><UL><li>g<li>h</ul>i",
            "a bc d\ne\nf\ng\nh\ni",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#x41;&copy &nbsp;x &nosuch; 1 < 2",
            "<b> &amp; A©  x &nosuch; 1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>a<!-- <p>b -->c<?x?>',
            "ac",
        ),
        ('<p title="a > b" data-x=\'<p>\'>kept<p class="cut off', "kept"),
        (
            "<html><head><meta charset=x><body><p>body</div></span> goes on",
            "body\ngoes on",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            '<p>text<div class="cookie-notice">c</div><div id=comments><p>c</div>',
            "text",
        ),
        ("<p>text<p hidden>h<div role=banner>b</div>", "text"),
        ('<body class="sidebar"><div class="has-sidebar shadow">text</div>', "text"),
        (
            "<form><main><p>wrapped</p><form>search</form></main>outside</form>",
            "wrapped",
        ),
        (
            "<article><header><h1>T</h1></header><p><a href=x>link</a></article><article>teaser</article>",
            "T\nlink",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>see <a href=x>this</a>',
            "see this",
        ),
        (
            "<div><h1>T</h1><p>a long enough text</div><div>other</div>",
            "T\na long enough text",
        ),
        (
            '<form class="sidebar-left"><h1>T</h1><p>most of the text<p class=ad>ad</form>',
            "T\nmost of the text",
        ),
        ("<svg/><p>after an empty element", "after an empty element"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert text_of(html) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& x",
                "<p>",
                "</p>",
                "<!--",
                "<script>",
                "<article>",
                "<h1>",
                "<a href",
            ]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip() != "" for line in text_of("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "</div>x", "<a ", '<p a="', "<!--", "<script>", "<article class=ad>x"],
)
def test_long_and_deeply_nested_pages_take_linear_time(piece):
    start_time = time.process_time()
    text_of(piece * 30_000)
    assert time.process_time() - start_time < 5


def test_removes_per_host_boilerplate_and_preserves_shared_article_content(shuffling):
    shared_quote = generate_paragraph(1000)
    rows = []
    expected = []
    for page_id in range(40):
        # A third of the pages duplicate one article, and a fifth of the rest quote the same passage.
        blocks = [
            generate_paragraph(0 if page_id % 3 == 0 else page_id),
            generate_paragraph(100 + page_id * bool(page_id % 3)),
        ]
        blocks += [shared_quote] * (page_id % 3 > 0 and page_id % 5 == 0)
        content = "".join(f"<p>{block}" for block in blocks)
        html = f"<div class=a>Welcome</div><div class=b{page_id}>Offer {page_id % 4}</div><div class=c>{content}</div>"
        rows.append((page_id, f"https://user@Big.example:8{page_id}/{page_id}", html))
        expected.append((page_id, "\n".join(blocks)))
    for page_id in range(50, 60):
        html = f"<article><p>{generate_paragraph(page_id)}<p>{shared_quote * (page_id < 57)}<p>Tell a friend"
        html += f"<div class=d>Offer {page_id % 2}</div>"
        rows.append((page_id, "//marked.example", html))
        expected.append(
            (
                page_id,
                "\n".join(
                    [generate_paragraph(page_id), *[shared_quote] * (page_id < 57)]
                ),
            )
        )
    # Templates are learned per host, so the same subtree is kept when the host is different or missing.
    banner_html = "<div class=a>Welcome</div>"
    rows += [
        (70, "https://small.example/", banner_html),
        (71, None, banner_html),
        (71, None, banner_html),
        (None, "no address", banner_html),
    ]
    expected += [(70, "Welcome"), (71, "Welcome"), (71, "Welcome"), (None, "Welcome")]
    rows += [
        (80, "https://big.example/", None),
        (81, "https://big.example/", f"{banner_html}<p>{'word ' * 500_000}"),
    ]
    expected += [(80, ""), (81, ("word " * 500_000).strip())]
    assert_rows(run_text_extraction(shuffling, rows), expected)


def test_extracts_article_text_from_generated_pages(spark):
    expected = []
    for page_id, url, html in read_generated_rows("pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", html)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    actual = queries.page_texts(spark, get_generated_dataset_dir("sf0.01")).toArrow()
    assert_rows(actual.drop_columns("n_template_elements"), expected)
    assert any(row[-1] for row in table_to_rows(actual))
