"""Test main-text extraction on hand-written pages with various layouts and on the sample pages."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.html_text import extract_main_text, main_text
from millrace.operators.frames import create_local_df
from tests.llm.support import generate_prose
from tests.support import values

ONE, TWO, OTHER = (generate_prose(random.Random(seed), 60) for seed in range(3))
KEYWORDS = " ".join(f"keyword{i}" for i in range(20))
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"

PAGES = {
    "semantic markup": (
        f"""<header><h1>Site</h1>{LINKS}</header><div id="cookieBanner"><p>{OTHER}</div><main><article>
        <header><h1>Title</h1><p>By someone</header><p>{ONE}<div class="ad-slot">{OTHER}</div><p>Yes.<h2>Part</h2>
        <p>{KEYWORDS}<form><label>Mail</label><p>{OTHER}</form><p>End.<h3>More</h3>{LINKS}<article><p>{OTHER}</article>
        </article><section><p>{OTHER}</section></main><aside>{OTHER}</aside><footer>{OTHER}</footer>""",
        ["Title", ONE, "Yes.", "Part", KEYWORDS, "End."],
    ),
    "no hints at all": (
        f"""<div>Welcome</div>{LINKS}<div>Log in</div>{LINKS}<h2>Title</h2><p>{ONE}</p><div>Short.</div><p>{TWO}</p>
        <div>Tags</div><div>{KEYWORDS}</div><div>Top</div><div>&copy; {OTHER}</div>""",
        ["Title", ONE, "Short.", TWO],
    ),
    "meaningless classes": (
        f"""<div class=a>{OTHER}</div>{LINKS}<div class=b><div><h1>Title</h1></div><div><p>Hi.<p>{ONE}<p>{TWO}<p>Bye.
        </div></div><div class=c><div><b>Reader</b><p>{OTHER}</div></div>""",
        ["Title", "Hi.", ONE, TWO, "Bye."],
    ),
    "wrappers": (
        f"<body class=sidebar><form><div class=content-sidebar>{LINKS}<main class=has-ads><p>{ONE}</main></div></form>",
        [ONE],
    ),
    "a form around everything": (
        f"<form><div id=logo><h1>Site</h1></div>{LINKS}<div><h1>Title</h1><p>{KEYWORDS}<p>{ONE}</div><div>Imprint",
        ["Title", KEYWORDS, ONE],
    ),
    "comments that outweigh an article in two parts": (
        f"""<div class=x><h1>Title</h1><p>{ONE}<p>{TWO}</div><div class=y>{OTHER}</div><div class=x><p>{ONE}</div>
        <div class=z>{f"<p>{OTHER}" * 9}</div>""",
        ["Title", ONE, TWO, ONE],
    ),
    "comments under a heading": (
        f"<article><h1>Title</h1><a href=#c>2 comments</a><p>{ONE}<h3>Comments (2)</h3><p>{OTHER}</article>",
        ["Title", ONE],
    ),
    "a layout table under the site's name": (
        f"""<div><h1>Site</h1><table><tr><td>{LINKS * 2}<td><h2>Title</h2>{ONE}<br><br>Yes.<br><br>{TWO}
        <td>{OTHER}</table><p>Imprint</div>""",
        ["Title", ONE, "Yes.", TWO],
    ),
    "names that run words together": (
        f"""<div class=cookiebar><p>{OTHER}</div><div><h1>Title</h1><p>{ONE}<div class=adbox>{OTHER}</div>
        <p class=commentary>{TWO}<ol class=commentlist><li>{OTHER}</ol></div>""",
        ["Title", ONE, TWO],
    ),
    "adverts that only their text marks": (
        f"<article><p>{ONE}<div>- Advertisement -<p><a href=x>Buy</a></div><p>{TWO}<ul><li>Ads</ul></article>",
        [ONE, TWO, "Ads"],
    ),
    "one paragraph before unnamed comments": (
        f"<div><div><h1>Title</h1><p>{ONE}</div>{f'<div><a href=u>Reader</a><p>{OTHER}</div>' * 3}</div>",
        ["Title", ONE],
    ),
    "a lead apart from its body": (
        f"<div><div><h1>Title</h1><p>{ONE}</div><a href=u>Author</a><div><p>{TWO}<p>{TWO}</div></div><p>{OTHER}",
        ["Title", ONE, TWO, TWO],
    ),
    "a second-level title beside an unnamed sidebar": (
        f"<div><div><h3>About</h3><p>{OTHER}{LINKS}</div><div><h2>Title</h2><p>{ONE}<p>Bye.</div></div>",
        ["Title", ONE, "Bye."],
    ),
    "three parts with a headline each": (
        "".join(f"<div><h1>{title}</h1><p>{ONE}<p>{TWO}</div>" for title in "ABC"),
        ["A", ONE, TWO, "B", ONE, TWO, "C", ONE, TWO],
    ),
    "parts of one paragraph": (
        "".join(f"<div><h1>{title}</h1><p>{ONE}</div>" for title in "ABCD"),
        ["A", ONE, "B", ONE, "C", ONE, "D", ONE],
    ),
    "unlike parts after the names of site and department": (
        f"""<div><h1>Site</h1><h1>News</h1><div class=a><h1>A</h1><p>{ONE}<p>{TWO}</div><div class=b>{OTHER}</div>
        <div class=c><div><h1>B</h1><p>{TWO}<p>{ONE}</div></div></div>""",
        ["A", ONE, TWO, "B", TWO, ONE],
    ),
    "unnamed sections between a notice and a comment": (
        f"""<div><p>{OTHER}</div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div><h2>Part</h2><p>{ONE}</div>
        <div><p>{TWO}</div><div><a href=u>Reader</a><p>{OTHER}</div><div>&copy; {OTHER}</div>""",
        ["Title", ONE, TWO, "Part", ONE, TWO],
    ),
    "a very short article": (
        f"{LINKS}<div><h1>Title</h1><p>Hi.</div><div>Imprint</div>",
        ["Title", "Hi."],
    ),
    "an article with a misleading class": (
        f"<article class='post comments-open'><p>{ONE}</article>",
        [ONE],
    ),
    "teasers as articles": (
        f"<div><h1>Title</h1><p>{ONE}</div><article><p>Read on</article>",
        ["Title", ONE],
    ),
    "headline before the article": (
        f"<h1>Title</h1>{LINKS}<article><p>{ONE}</article>",
        ["Title", ONE],
    ),
    "references and white space": (
        "<article><P>a &amp;amp; b&#33;\n\t<b>c</b>d&nbsp; &lt;p&gt;<br>e<br> <br/>1 < 2</article>",
        ["a &amp; b! cd <p> e", "1 < 2"],
    ),
    "invisible parts": (
        """<title>T</title><article><script>x = "</p><p>no"</script><style>p {}</style><!-- <p>no --><![if x]>
        <p title="a > b">Yes<span hidden>no</span><p style="display: none">no</article><p class="cut""",
        ["Yes"],
    ),
    "tables and code": (
        "<article><table><tr><td>a<td>b<tr><td>c</table><pre>x <span class=comment># y</span></pre></article>",
        ["a", "b", "c", "x # y"],
    ),
    "only boilerplate": (f"<div>Menu</div>{LINKS}<footer>{ONE}</footer>", []),
    "plain text": ("just words", ["just words"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    markup, expected_blocks = PAGES[name]
    assert main_text(markup) == "\n\n".join(expected_blocks)


def test_job_extracts_article_from_every_sample_page(spark, corpus):
    expected = []
    for page_id, url, markup in values(
        queries.read_corpus_table(spark, corpus, "pages"), "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        values(queries.main_texts(spark, corpus), "page_id", "url", "text", "n_chars")
        == expected
    )


FRAGMENTS = """< > </ <!-- <![ " = &# <p> </p> <li> <td> <b> </b> <main> <article> </article> <h1> <nav> <br>""".split()


@given(
    st.lists(
        st.sampled_from(
            [
                *FRAGMENTS,
                "<a href=x>",
                "<form>",
                "<script>",
                "<span role=main>",
                "x",
                ONE,
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_handles_very_long_and_deeply_nested_pages():
    assert main_text(f"<article>{f'<p>{ONE}' * 5000}") == "\n\n".join([ONE] * 5000)
    assert (
        main_text("<div><b>" * 30_000 + ONE + "</i>" * 30_000 + "<a " * 30_000) == ONE
    )
    assert main_text(f"&#{'9' * 5000};") == "�"


@pytest.mark.parametrize("end", ["</div>", ""])
def test_preserves_all_sections_of_large_page(end):
    text = main_text(
        "".join(f"<div><h1>{i}</h1><p>{ONE}<p>{TWO}{end}" for i in range(3000))
    )
    assert text.split("\n\n")[::3] == list(map(str, range(3000)))


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    pages = create_local_df(
        spark,
        [(1, "<p>a"), (1, "<p>a"), (None, None), (2, "")],
        "page_id long, html string",
    )
    extracted = extract_main_text(pages.withColumn("text", F.lit(7)))
    assert values(extracted, "page_id", "text") == [
        (None, ""),
        (1, "a"),
        (1, "a"),
        (2, ""),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
