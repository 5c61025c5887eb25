"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aeromart.llm.html_tree import parse_page
from aeromart.llm.main_text import composite_density, extract_main_text, with_main_text
from tests.llm.corpus import CONFLICTING_COLUMNS, TextGenerator, make_df, collect_tuples

ONE, TWO, THREE, OTHER = (TextGenerator(seed).text(45) for seed in range(4))
ARTICLE = f"Title\n{ONE}\n{TWO}\n{THREE}"
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">section {i}</a>' for i in range(8)) + "</ul>"
)
REPLIES = f"<div><b>Kim</b><p>{OTHER}</p><p>{OTHER}</p></div>" * 5

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>{BODY}</article></main>"
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "bare divs": f"<div>{LINKS}</div><div>Buy now, it is the best offer of the year</div>"
    f"<div><h1>Title</h1>{BODY}</div><div>{LINKS}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td><a href=/>more</a><tr><td>Imprint</table>",
    "no container": f"{LINKS}<h1>Title</h1>{BODY}<div><a href=/>home</a></div>",
    "headline apart": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div>",
    "headline in a box": f"<div>{LINKS}</div><div><div><h1>Title</h1></div><div class=x>{BODY}</div></div>",
    "split by an ad": f"{LINKS}<div><h1>Title</h1><div class=t><p>{ONE}<p>{TWO}</div><div class=adSlot>{OTHER}</div>"
    f"<div class=t><p>{THREE}</div></div>",
    "uneven sections": f"{LINKS}<main><h1>Title</h1><section><p>{ONE}<p>{TWO}</section><div><p>{THREE}</div></main>",
    "long comments": f"<div class=post><h1>Title</h1>{BODY}</div><section id=comments>{REPLIES}</section>",
    "unnamed comments": f"<article><h1>Title</h1>{BODY}</article><div><h3>Replies</h3>{REPLIES}</div>",
    "nothing named": f"<div><div><h1>Title</h1>{BODY}</div><div>{REPLIES}</div><div><p>{OTHER}</div><p>{OTHER}</div>",
    "nested comments": f"<article><h1>Title</h1>{BODY}<section><article><p>{OTHER}</article></section></article>",
    "clutter inside": f"<article><header><h1>Title</h1></header><p>{ONE}</p><div>{LINKS}</div><p>{TWO}</p>"
    f"<form><p>{OTHER}</p></form><p hidden>{OTHER}</p><p style='display: none'>x</p><p>{THREE}</p></article>",
    "wrapped": f"<form><div class='page has-sidebar'><div><h1>Title</h1>{BODY}</div>"
    f"<div class=sidebar>{OTHER}</div><div role=dialog>{OTHER}</div></div></form>",
    "teasers": f"<div><h1>Title</h1>{BODY}</div><div>{'<article><a href=/x>Read this next</a></article>' * 9}</div>",
    "line breaks": f"{LINKS}<div><h1>Title</h1>{ONE}<br><br>{TWO}<BR/>{THREE}</div><div>Imprint</div>",
    "unclosed": "<TITLE>x</TITLE><script>a='</p><p>'</script><!-- <p>no -->"
    f"<DIV><h1>Title<p><b>{ONE}<p>{TWO}<p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a\n\t b&nbsp;&amp;&#233;&#x41;&lt;p&gt; <i>c</i>d 1 < 2",
            "a b &éA<p> cd 1 < 2",
        ),
        (
            '<p title="a > b">see <a href=x>this</a>.</p><ul><li>one<li>two</ul>',
            "see this.\none\ntwo",
        ),
        (
            f"<div class=x>{OTHER}</div><article><h1>Hi</h1><p>Short.</p></article>",
            "Hi\nShort.",
        ),
        (
            f"<article><p>{ONE}<p><a href=x>source</a><table><tr><td>1<td>2</table></article>",
            f"{ONE}\nsource\n1\n2",
        ),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("plain text", "plain text"),
        (LINKS, ""),
        ("<nav>menu</nav><script>never closed", ""),
    ],
    ids=[
        "references",
        "inline",
        "short",
        "small blocks",
        "huge reference",
        "no markup",
        "only links",
        "no article",
    ],
)
def test_decodes_blocks_and_preserves_article_content(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "name", ["post has-comments", "content-with-sidebar", "entry tag-cookies", "noAds"]
)
def test_descriptive_class_name_does_not_mark_article_as_boilerplate(name):
    page = f'{LINKS}<div class="{name}"><h2>Title</h2>{BODY}</div><div class=sidebar>{OTHER}</div>'
    assert extract_main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "inner, shown",
    [
        ("<span class=ad>buy <span>it</span> now</span>", ""),
        ("<B HIDDEN>x</B><a href=x style='display:none'>y</a>", ""),
        (
            "<svg><svg/><svg></svg>label</svg><template><template></template>x</template>",
            "",
        ),
        ("<!-->b<!-- x --!> ", "b "),
        ("<code><span class=comment># b</span></code> ", "# b "),
        ("<a class=sponsored href=x>b</a> ", "b "),
        ("<img class=ad>b <span hidden>never closed ", "b never closed "),
    ],
    ids=["advert", "hidden", "nested", "odd comments", "code", "link", "no end tag"],
)
def test_removes_inline_boilerplate_without_splitting_sentence(inner, shown):
    assert (
        extract_main_text(f"<p>{ONE} {inner}{TWO}</p><p>{THREE}</span></p>")
        == f"{ONE} {shown}{TWO}\n{THREE}"
    )


def test_links_and_tags_lower_text_density():
    nodes = parse_page(
        f"<div>{ONE}</div><div><p>{ONE[:99]}<p>{ONE[99:]}</div><div><a href=x>{ONE}</a></div>"
    )
    plain, tagged, linked = (
        composite_density(node, nodes[0]) for node in nodes[0].children
    )
    assert plain > tagged > linked == 0


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<ul><li>", "</b></div>", "<a href='", "<!--", "<p x=", "<", "<div>a"],
)
def test_pathological_markup_parses_in_linear_time_without_recursion(piece):
    assert (
        extract_main_text(f"<article><h1>{ONE}</h1></article>" + piece * 30_000) == ONE
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&'\"= ax",
                "<p>",
                "</p>",
                "<a href>",
                "<li>",
                "<article>",
                "<nav>",
                "<h1>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_with_main_text_sets_text_and_preserves_other_columns(spark):
    rows = [
        (1, BODY * 3000, "old"),
        (2, "<p>a", None),
        (2, "<p>a", None),
        (3, "", "old"),
        (None, None, None),
    ]
    df = make_df(spark, "page_id long, html string, text string", rows, clashing=True)
    texts = ["\n".join([ONE, TWO, THREE] * 3000), "a", "a", "", ""]
    assert collect_tuples(with_main_text(df)) == [
        (*row[:2], *CONFLICTING_COLUMNS, text) for row, text in zip(rows, texts)
    ]
    assert collect_tuples(with_main_text(df.limit(0))) == []
