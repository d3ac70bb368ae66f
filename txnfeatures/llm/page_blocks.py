"""Cut an HTML page into its leaf blocks of text.

A leaf block is a run of text without a block-level tag inside. Each block knows
the tags around it, with the words of their ``class``, ``id`` and ``role``, and how
much of its text is linked. Markup need not be well formed: an end tag closes
the nearest open element of its name, and unclosed elements end with the page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from ..functions.shipping import ship

ship(__name__)

INLINE = frozenset((
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript head title svg annotation iframe object canvas audio video select textarea button".split())
#: Inside these a slash at the end of a tag closes it; elsewhere it means nothing.
DRAWN = frozenset(("svg", "math"))
RAW = frozenset("script style textarea title iframe noscript".split())
#: Tags whose start ends an open element of the same kind.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
#: Elements that an implied end does not cross.
SCOPES = frozenset("ul ol dl table article section aside nav div main body header footer form blockquote".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?=>|\Z)|[^>]*)(?P<close>>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden|style|data-main)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A leaf block: its text and the marks of the elements around it, outermost first.

    ``label`` is the nearest ``data-main`` attribute of a labelled page.
    """

    text: str
    path: tuple[str, ...]
    linked: int = 0
    label: int | None = None


@dataclass
class _Open:
    tag: str
    marks: tuple[str, ...]
    hidden: bool
    label: int | None = None


@dataclass
class _Builder:
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def flush(self, stack: list[_Open]) -> None:
        text = SPACE.sub(" ", "".join(self.pieces)).strip()
        if text:
            path = tuple(mark for e in stack for mark in e.marks)
            label = next((e.label for e in reversed(stack) if e.label is not None), None)
            self.blocks.append(Block(text, path, min(self.linked, len(text)), label))
        self.pieces, self.linked = [], 0


def _opened(tag: str, attrs: str, parent_hidden: bool) -> _Open:
    marks, hidden, label = [tag], parent_hidden or tag in HIDDEN, None
    for name, *values in ATTRIBUTE.findall(attrs) if attrs else ():
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            marks += [f".{w.lower()}" for w in WORD.findall(value)]
        elif name == "data-main":
            label = int(value) if value.isdigit() else None
        elif name == "style":
            hidden = hidden or "display:none" in value.replace(" ", "").lower()
        else:
            hidden = hidden or (name == "hidden" and value.lower() != "until-found") or value.lower() == "true"
    return _Open(tag, tuple(marks), hidden, label)


def leaf_blocks(page: str) -> list[Block]:
    """The visible leaf blocks of a page in order, their text decoded and with single spaces."""
    built, stack, at = _Builder(), [], 0
    while True:
        token = TOKEN.search(page, at)
        text = page[at: token.start() if token else len(page)]
        if text and not (stack and stack[-1].hidden):
            text = html.unescape(text)
            built.pieces.append(text)
            if any(e.tag == "a" for e in stack[-4:]):
                built.linked += len(text.strip())
        if not token:
            break
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            places = [i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag]
            if places and (tag not in INLINE or not any(e.tag in SCOPES for e in stack[places[0] + 1:])):
                if not stack[places[0]].hidden and any(e.tag not in INLINE for e in stack[places[0]:]):
                    built.flush(stack)
                del stack[places[0]:]
            continue
        if tag in INLINE or tag in HIDDEN or (stack and stack[-1].hidden):
            if tag == "br":
                built.pieces.append(" ")
        else:
            built.flush(stack)
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag in CLOSES.get(tag, ()):
                    del stack[i:]
                    break
                if stack[i].tag in SCOPES:
                    break
        closed = token["attrs"].endswith("/") and (tag in DRAWN or any(e.tag in DRAWN for e in stack))
        if tag not in VOID and not closed:
            stack.append(_opened(tag, token["attrs"], bool(stack) and stack[-1].hidden))
            if tag in RAW:
                end = re.compile(rf"</{tag}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
    built.flush(stack)
    return built.blocks
