"""Main texts of pages written for the test."""

import time

import pytest

from gavel.llm.html_text import main_text

LONG = "A sentence that is long enough to be the text of an article, with no links in it."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("plain &amp; simple", "plain & simple"),
    (f"<nav>{MENU}</nav><article><h1>Title</h1><p>{LONG}<p>a  <b>b\n<br>c</article><footer>{LONG}</footer>", f"Title\n\n{LONG}\n\na b c"),
    (f"<div id=main><p>{LONG}</p><p>{LONG} &lt;2&gt;</p></div><div class='side'>{MENU}</div>", f"{LONG}\n\n{LONG} <2>"),
    (f"<script>var a='</p>{LONG}'</script><style>p{{}}</style><!-- {LONG} --><p>{LONG}</p>", LONG),
    (f"<article><p>{LONG}</p><div class='comments'><p>{LONG}{LONG}</p></div><form>{LONG}</form><p>{LONG}", f"{LONG}\n\n{LONG}"),
    ("<p>1 < 2 and <a title='x > y'>3</a></p>", "1 < 2 and 3"),
    (f"<div class='content no-sidebar'><p>{LONG}</p></div><div class='site-footer'>{LONG[:40]}</div>", LONG),
    (f"<article class='post category-social'><p>{LONG}</p></article><footer>{LONG * 2}</footer>", LONG),
    (f"<div><p>{LONG}</p></div><div class=related><article>{LONG[:50]}</article></div>", LONG),
    (f"<form id=menu><article class=social><p>{LONG}</p><select><option>{LONG}</select></article></form><footer>{LONG}</footer>", LONG),
    (f"<div class=banner><p>{LONG}</p><p>{LONG}</p></div><nav>{MENU * 9}</nav>", f"{LONG}\n\n{LONG}"),
    (f"<main><article><p>{LONG}</p></article><div id=comments><p>{LONG * 5}</p></div></main>", LONG),
    *((f"<article><p>{LONG}</p></article><div class='{name}'><p>{LONG[:60]}</p></div>", LONG)
      for name in ("reader-comments", "user-comments", "advertising", "header", "site-header")),
    (f"<article><div class=header><h1>Own</h1></div><p>{LONG}</p></article>", f"Own\n\n{LONG}"),
    (f"""<p>{LONG}<img alt="5" tall"> and <a title = 'x > "y' href=a"b>more</a>""", f"{LONG} and more"),
    (f"<header>{LONG}</header><main><header><h1>Own</h1></header><p>{LONG}</p></main>", f"Own\n\n{LONG}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_deep_page():
    assert main_text("<div>" * 3000 + LONG) == LONG


@pytest.mark.parametrize("part", ["<b>x ", "<b><p>x ", "<a href='x>", '<p title="x>', "</i>x<b>", "<article>x ", "<li><i>x "])
def test_unclosed_parts_take_linear_time(part):
    def seconds(count):
        start = time.process_time()
        main_text(part * count + LONG)
        return time.process_time() - start

    assert seconds(100_000) < 40 * max(seconds(5_000), 0.05)
