"""Article extraction on pages the model has not seen, and on odd markup."""

from __future__ import annotations

import pytest

from txnfeatures.llm.labelled_pages import labelled_pages
from txnfeatures.llm.main_text import default_model, extract_main_text, main_text
from txnfeatures.llm.page_blocks import leaf_blocks


def test_held_out_pages_are_labelled_well():
    model, wrong, blocks = default_model(), 0, 0
    for page in labelled_pages(150, seed=77):
        found = leaf_blocks(page)
        wrong += sum(label != b.label for label, b in zip(model.decode(found), found))
        blocks += len(found)
    assert wrong < 0.05 * blocks


def test_pages_with_broken_markup(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p><b>First  line<br>goes\non.<p>Second.</p></article><footer>&copy; me</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<!-- only -->"), (1, "u", page)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A & B\n\nFirst line goes on.\n\nSecond."
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, text, len(text)), (2, "", 0), (3, "", 0), (None, "", 0), (1, text, len(text))]
    assert main_text(None, default_model()) == ""


@pytest.mark.parametrize("layout", ["<article>{}</article>", "<main>{}</main>", '<div class="post-content">{}</div>', "<div>{}</div>"])
@pytest.mark.parametrize("part", [
    '<section id="reader-comments"><h3>Comments</h3><p>I liked this very much, thank you.</p></section>',
    '<div class="notice"><p>This page will move to a new address soon.</p></div>',
    '<div class="advert">Buy two lamps and get the third one free today.</div>',
    '<form action="/go"><label>Your name</label><input name="n"><button>Send</button></form>',
    "<aside><p>Other readers also looked at these pages.</p></aside>",
])
def test_parts_inside_an_article_that_do_not_belong_to_it(layout, part):
    first = ["The old bridge", "The bridge was built of stone in the spring. It carried carts for many years.", "Then the river rose and took one arch."]
    last = ["The town repaired it within a year, and it stands to this day."]
    body = f"<h1>{first[0]}</h1><p>{first[1]}</p><p>{first[2]}</p>{part}<p>{last[0]}</p>"
    page = f'<html><body><nav><ul><li><a href="/">Home</a></li></ul></nav>{layout.format(body)}<footer><p>&copy; The town</p></footer></body></html>'
    after = layout.format(body.replace(part, "") + part)  # also at the article's end
    assert main_text(page, default_model()) == "\n\n".join(first + last)
    assert main_text(page.replace(layout.format(body), after), default_model()) == "\n\n".join(first + last)


@pytest.mark.parametrize("markup, texts", [
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p>", ["Let x=2 hold."]),
    ("<p>One <svg><path d='M0'/></svg>line <script>var a</script>only.</p>", ["One line only."]),
    ("<p>Before.</p><script src='a.js'/>var leaked = 1;</script><p>After.</p>", ["Before.", "After."]),
    ("<p>Before.</p><a href='x>link</a><p>After.</p>", ["Before.", "link", "After."]),
    ("<div hidden>No<p>no</p></div>Yes<template><div>no</template> too", ["Yes too"]),
])
def test_blocks_of_unusual_markup(markup, texts):
    assert [b.text for b in leaf_blocks(markup)] == texts
