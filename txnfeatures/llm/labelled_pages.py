"""Build labelled pages: common page layouts filled with drawn text.

Each page mixes one way to mark up an article with several kinds of surrounding
parts, in changing order and depth. Every text block carries its label, 1 for
the article and 0 for all else, as the attribute ``data-main``. The words are
drawn letters, so a model learns from markup and shape, not from a vocabulary.
"""

from __future__ import annotations

import random

ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="post-content">{}</div>',
    '<div id="content"><div class="entry">{}</div></div>', '<div class="article-body">{}</div>', '<section class="story text">{}</section>',
    '<div id="main"><div class="body">{}</div></div>', "<div>{}</div>")
LINK_LISTS = (
    "<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>', '<ul class="nav navbar">{}</ul>', '<div class="breadcrumbs"><ol>{}</ol></div>',
    '<div class="related links"><ul>{}</ul></div>', '<div class="share social"><ul>{}</ul></div>', '<div class="tags"><ul>{}</ul></div>')
SHORT_PARTS = (
    "<header>{}</header>", '<div id="header" class="site-header">{}</div>', "<footer>{}</footer>", '<div id="footer">{}</div>',
    '<div class="copyright legal">{}</div>', '<form class="search">{}</form>', '<form class="newsletter subscribe">{}</form>', "<form>{}</form>",
    '<div class="login signup">{}</div>', '<div class="byline meta">{}</div>')
LONG_PARTS = (
    "<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="sidebar" class="widget">{}</div>', '<div class="ad">{}</div>', '<div class="ads">{}</div>',
    '<div class="advert">{}</div>', '<div class="advertisement">{}</div>', '<div class="sponsored promo">{}</div>', '<div class="banner">{}</div>',
    '<div class="notice">{}</div>', '<div class="cookie notice">{}</div>', '<div class="cookie-consent" role="dialog">{}</div>', '<div class="alert" role="alert">{}</div>',
    '<div class="privacy gdpr popup modal">{}</div>', '<section class="comments">{}</section>', '<section id="reader-comments">{}</section>',
    '<div id="comments"><div class="comment reply">{}</div></div>',
    '<ol class="comment-list"><li class="comment">{}</li></ol>', '<section id="disqus_thread" class="discussion responses">{}</section>')


def _sentence(rng: random.Random, words: int) -> str:
    drawn = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(words)]
    return " ".join(drawn).capitalize() + rng.choice((".", ".", ".", "?", "", "!"))


def _text(rng: random.Random, sentences: int) -> str:
    return " ".join(_sentence(rng, rng.randint(1, 18)) for _ in range(sentences))


def _block(rng: random.Random, tag: str, text: str, main: int) -> str:
    return f'<{tag} data-main="{main}">{text}</{tag}>'


def labelled_page(rng: random.Random) -> str:
    """One page; ``data-main`` on each block element holds its label."""
    body = [_block(rng, rng.choice(("h1", "h1", "h2")), _sentence(rng, rng.randint(2, 12)), 1)] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 14)):
        tag = rng.choices(("p", "h2", "h3", "li", "blockquote", "td", "pre"), (24, 1, 1, 2, 1, 1, 1))[0]
        text = _text(rng, 1 if tag[0] == "h" else rng.choice((1, 1, 2, 4, 8)))
        if rng.random() < 0.15:
            text = f'<a href="/">{text[:12]}</a>{text[12:]}'
        body.append(_block(rng, tag, text, 1))
    for _ in range(rng.choice((0, 0, 1, 1, 2, 3))):  # parts inside the article that don't belong to it
        inner = "".join(_block(rng, rng.choice(("p", "p", "div", "li", "h3", "label")), _text(rng, rng.randint(1, 4)), 0) for _ in range(rng.randint(1, 3)))
        body.insert(rng.randint(1, len(body)), rng.choice(LONG_PARTS + SHORT_PARTS).format(inner))
    parts = []
    for _ in range(rng.randint(2, 7)):
        kind = rng.random()
        if kind < 0.35:
            links = "".join(_block(rng, "li", f'<a href="/">{_sentence(rng, rng.randint(1, 5)).rstrip(".")}</a>', 0) for _ in range(rng.randint(2, 8)))
            parts.append(rng.choice(LINK_LISTS).format(links))
        elif kind < 0.6:
            text = rng.choice(("&copy; ", "", "", "")) + _text(rng, 1)
            parts.append(rng.choice(SHORT_PARTS).format(_block(rng, rng.choice(("p", "div", "h1", "label")), text, 0)))
        else:
            parts.append(rng.choice(LONG_PARTS).format("".join(
                _block(rng, rng.choice(("p", "p", "div", "h3")), _text(rng, rng.randint(1, 6)), 0) for _ in range(rng.randint(1, 4)))))
    at = rng.randint(0, len(parts))
    page = "".join([*parts[:at], rng.choice(ARTICLES).format("".join(body)), *parts[at:]])
    return f"<html><body>{page if rng.random() < 0.7 else f'<div class=page>{page}</div>'}</body></html>"


def labelled_pages(n: int = 600, seed: int = 5) -> list[str]:
    """The same ``n`` pages for the same seed."""
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
