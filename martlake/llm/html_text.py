"""Main text of web pages as the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, so running text outweighs menus and link lists; a linear scan finds the
contiguous stretch with the largest sum.  The weights are learned from pages that
label their own content with an ``article`` or ``main`` element: a tag costs more
the more often it stands outside of such elements.  Inside them, tags cost nothing, so
that tables and lists of links don't break up an article.  Elements that announce
themselves as something else (navigation, adverts, forms, comments ...) are left
out before scoring and don't interrupt the text around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import hash_place, texts_of

_TOKEN = re.compile(
    r"""(?isx)
    <!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math|object|canvas|select)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>
    | (?P<text>[^<]++|<)
    """)

_CONTENT = {"article", "main"}  # nothing in them costs anything
_ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "header"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var wbr br".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_CONTAINERS = set("div section ul ol dl table figure details fieldset".split())
# Their ids are often made from a heading's words.
_ANCHORED = {"section", "p", "h1", "h2", "h3", "h4", "h5", "h6"}

_ATTRIBUTE = re.compile(r"""(?i)(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Names by which elements announce that they aren't part of the article.
_ASIDE_NAME = re.compile(
    r"(?i)(?<![a-z])(?:ads?|adverts?|advertisement|advertising|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|"
    r"notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|sidebar|side-bar|menu|navbar|nav|navigation|breadcrumbs?|"
    r"footer|masthead|site-header|page-header|comments?|disqus|respond|replies|social|share|sharing|related|recommended|widget|"
    r"search|pagination|pager|contentinfo|complementary|toolbar|skip-link|header)(?![a-z])")
_NOT_ASIDE = re.compile(r"(?i)^(?:has|with|no|without)-|^(?:article|post|entry|story|content)-?(?:header|banner)")


def _announced(name: str, attributes: str, content: bool = False) -> bool:
    """Whether an element says that it isn't part of the article.

    Inside a ``content`` element only a whole class or role of a container does.
    """
    if name in _ASIDE:
        return True
    if not attributes or name in _CONTENT | {"html", "body"} and "comment" not in attributes.lower():
        return False
    named = [(kind.lower(), w) for kind, *values in _ATTRIBUTE.findall(attributes) for w in " ".join(values).split()]
    if content or name in _ANCHORED:
        return name in _CONTAINERS and any(kind != "id" and _ASIDE_NAME.fullmatch(w) for kind, w in named)
    return any(_ASIDE_NAME.search(w) and not _NOT_ASIDE.search(w) for _, w in named)


# The cells of a table of data are short, while a table of links pays for its links.
_TABLE = dict.fromkeys("table thead tbody tfoot tr th td caption colgroup col".split(), -0.05)
# Before anything is learned: what running text is made of costs little.
_TEXT_TAGS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 b i em strong span br blockquote code pre".split(), -0.1) | {"li": -0.5, "a": -0.5} | _TABLE


@dataclass
class Weights:
    """Score of a word, and of each tag name; ``other`` is for tags never seen."""

    word: float = 1.0
    other: float = -3.0
    tags: dict[str, float] = field(default_factory=_TEXT_TAGS.copy)


def _tokens(html: str) -> list[tuple[str, str, bool, str]]:
    """``(text, tag name, closing, attributes)`` of a page; comments and unseen elements are gone."""
    out = []
    for m in _TOKEN.finditer(html):
        if m["text"]:
            out.append((m["text"], "", False, ""))
        elif m["name"]:
            out.append(("", m["name"].lower(), bool(m["close"]), m["attributes"]))
    return out


def _end_of(tokens: list, at: int) -> int:
    """Index just after the element opened at ``at``.

    An element whose end tag is missing ends before the next content element, or
    else with its first block of text.
    """
    name, depth = tokens[at][1], 0
    fallback = None
    for k in range(at, len(tokens)):
        text, other, closing, _ = tokens[k]
        if other == name:
            if name in ("p", "li") and not closing and k > at:
                return k
            depth += -1 if closing else 1
            if depth == 0:
                return k + 1
        elif k > at and other and other not in _INLINE:
            if name == "p":
                return k
            if other in _CONTENT and not closing and fallback is None:
                fallback = k
    if fallback is not None:
        return fallback
    return next((k for k in range(at + 1, len(tokens)) if tokens[k][1] and tokens[k][1] not in _INLINE), len(tokens))


def learn_weights(pages: list[str]) -> Weights:
    """Weights from pages with content elements; those without one teach nothing."""
    inside, outside = Counter(), Counter()
    for html in pages:
        tokens, depth = _tokens(html), 0
        if not any(name in _CONTENT for _, name, _, _ in tokens):
            continue
        for text, name, closing, _ in tokens:
            if name in _CONTENT:
                depth = max(0, depth + (-1 if closing else 1))
            elif name:
                (inside if depth else outside)[name] += 1
            else:
                (inside if depth else outside)[""] += len(text.split())
    if not inside:
        return Weights()
    odds = lambda name: log((inside[name] + 1) / (outside[name] + 1))
    return Weights(word=min(3.0, max(0.5, odds(""))),
                   tags=_TEXT_TAGS | {name: -min(3.0, max(0.1, 1 - odds(name))) for name in {*inside, *outside} if name} | _TABLE)


def main_text(html: str, weights: Weights) -> str:
    """The page's article: blocks of text joined by blank lines, "" if there is none."""
    tokens = _tokens(html)
    labelled = any(name in _CONTENT and not closing for _, name, closing, _ in tokens)
    blocks: list[list[str]] = [[]]
    run = best = 0.0
    start, found, content, k = 0, None, 0, 0
    while k < len(tokens):
        text, name, closing, attributes = tokens[k]
        if text:
            blocks[-1].append(text)
            words = len(text.split()) * (weights.word if content or not labelled else -weights.word)
            if words:
                if run <= 0:
                    run, start = 0.0, len(blocks) - 1
                run += words
                if run > best:
                    best, found = run, (start, len(blocks))
        elif not closing and name not in _VOID and _announced(name, attributes, content > 0) and not (name == "header" and content):
            k = _end_of(tokens, k)
            if name not in _INLINE:
                blocks.append([])
            continue
        else:
            if not content:
                run += weights.tags.get(name, weights.other)
            if name in _CONTENT:
                content = max(0, content + (-1 if closing else 1))
            if name == "br" or name in ("td", "th"):
                blocks[-1].append(" ")
            elif name not in _INLINE:
                blocks.append([])
        k += 1
    if not found:
        return ""
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks[slice(*found)])
    return "\n\n".join(line for line in lines if line)


def fit_weights(pages: DataFrame, rows: int = 500) -> Weights:
    """Learn weights from about ``rows`` pages, chosen by a hash of their ``html``; the bound of what reaches Spark's driver."""
    pages = pages.where("html IS NOT NULL").select("html")
    sample = pages.where(hash_place("html") < rows / max(1, pages.count())).collect()
    return learn_weights([r["html"] for r in sample])


def extract_text(html: Column, weights: Weights) -> Column:
    """Main text of each page, which may have any length; "" for null, empty and contentless pages."""

    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(x, weights) for part in texts_of(column) for x in part], pa.string())

    return run(html)


def page_texts(pages: DataFrame, rows: int = 500) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = pages.select("page_id", "url", extract_text(F.col("html"), fit_weights(pages, rows)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
