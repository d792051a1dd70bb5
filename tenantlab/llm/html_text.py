"""Main text of web pages by two passes of block rules.

A page is cut into blocks of running text. The first pass looks at each block
alone: link density, stop-word density and length mark it as text or as
boilerplate, or leave it open when it is too short to tell. In the second pass
an open block takes the label of its nearest decided neighbours. Parts that the
markup itself names as something else (menus, forms, comments, adverts) are no
blocks at all. A page's article element speaks for the blocks inside it: they go
only when they are mostly links, or open with boilerplate on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LINK_DENSITY = 0.33
MIN_STOP_DENSITY = 0.2
SHORT_CHARS = 70
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his in is it its not of on or she that the their
    they this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht
    sich sie sind und von war wie wird zu zum zur
    au aux avec ce ces dans de du elle en est et il la le les leur mais ne nous ou par pas pour qui que sa se ses
    son sont sur un une vous
    al como con del el ella ellos era esta este fue las los más para pero por se sin su sus una y
    """.split()
)

# Comments and elements without text of the page; PLAIN ones reach to its end if they aren't closed.
PLAIN = frozenset(["!--", "script", "style", "textarea", "title"])
HIDDEN = PLAIN | frozenset("noscript template select button svg math iframe object canvas".split())
HIDDEN_START = re.compile(rf"<(?:(!--)|({'|'.join(sorted(HIDDEN - {'!--'}))})(?=[\s>/])[^>]*>)", re.I)
HIDDEN_END = {name: re.compile("-->" if name == "!--" else rf"</{name}\s*>", re.I) for name in HIDDEN}
TAG = re.compile(r"""(<[a-zA-Z/!?](?:[^>"']|"[^"]*"|'[^']*')*+>|<[a-zA-Z/!?][^>]*(?:>|\Z))""")
NAME = re.compile(r"</?\s*([a-zA-Z][a-zA-Z0-9]*)")
INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
# The end tag of an option may be left out: it ends before any tag that isn't inline.
OPTION = re.compile(rf"<option(?=[\s>/])[^>]*>[^<]*(?:</?(?:{'|'.join(sorted(INLINE))})(?=[\s>/])[^>]*>[^<]*)*", re.I)
ARTICLE = frozenset(["article", "main"])
ARTICLE_START = re.compile(r"<(?:article|main)(?=[\s>/])", re.I)
ASIDE = frozenset(["nav", "footer", "aside", "form", "menu", "dialog"])
LABEL = re.compile(
    r"""\s(?:class|id|role|aria-label)\s*=\s*(?:"([^">]*)"|'([^'>]*)'|([^"'\s>]+))""",
    re.I,
)
# Words for parts which aren't the article, at the start or the end of a class name, id or role.
PART_WORD = re.compile(
    r"""ads?|advert\w*|sponsor\w*|promos?|promotions?|banners?|nav|navbar|navigation|menus?|menubar|breadcrumbs?|
    sidebar|widgets?|complementary|footer|contentinfo|masthead|cookies?|consent|notices?|alerts?|popups?|modal|
    newsletters?|subscribe|subscription|signup|login|search|comments?|commentlist|disqus\w*|respond|replies|share|
    sharing|social|recommended|recommendations|pagination|pager|toolbar""",
    re.X,
)
# Other names of such parts, which mean something else when a word is missing.
PART_NAMES = frozenset(["related", "side-bar", "site-header", "page-header"])
LISTED = frozenset("articles content items links news pages posts products stories topics".split())
COMMENT = frozenset(["comment", "comments", "reply", "replies"])
# "has-sidebar" tells something about a part beside this one.
ABOUT_OTHERS = frozenset(["has", "is", "no", "with", "without"])


@lru_cache(maxsize=4096)
def names_other_part(label: str) -> bool:
    """Whether a class attribute, id or role names a part which isn't the article."""
    for name in label.lower().split():
        words = re.split("[-_]+", name.strip("-_"))
        if words[0] in ABOUT_OTHERS:
            continue
        if PART_WORD.fullmatch(words[0]) or PART_WORD.fullmatch(words[-1]) or name in PART_NAMES:
            return True
        if "related" in words and LISTED & set(words):
            return True
    return False


def labels(tag: str) -> list[str]:
    """The class, id, role and label of a start tag."""
    return ["".join(found) for found in LABEL.findall(tag)]


def visible(html: str) -> str:
    """``html`` with a space for each hidden element; unclosed ones that aren't PLAIN keep their content."""
    kept, at, start, endless = [], 0, 0, set()
    while found := HIDDEN_START.search(html, start):
        name = (found[1] or found[2]).lower()
        start = found.end()
        end = None if name in endless else HIDDEN_END[name].search(html, start)
        if end or name in PLAIN:
            kept.append(html[at : found.start()])
            at = start = end.end() if end else len(html)
        else:
            endless.add(name)
    return OPTION.sub(" ", " ".join([*kept, html[at:]]))


def large_parts(parts: list[str]) -> set[int]:
    """Places in ``parts`` (texts and tags in turn) of the tags whose elements hold most of the text."""
    total, opened, sizes = 0, {}, {}
    for i, part in enumerate(parts):
        if not i % 2:
            total += len(part.strip())
        elif name := NAME.match(part):
            same = opened.setdefault(name[1].lower(), [])
            if part[1] != "/":
                same.append((i, total))
            elif same:
                start, before = same.pop()
                sizes[start] = total - before
    sizes |= {start: total - before for same in opened.values() for start, before in same}
    return {start for start, size in sizes.items() if 2 * size > total}


def blocks(html: str) -> Iterator[tuple[str, int, bool]]:
    """The text blocks of a page: text, characters inside links, inside an article."""
    text: list[str] = []
    linked, in_link, in_article, line_breaks = 0, False, 0, 0
    skipped, depth, own_articles, seen_article = "", 0, 0, False
    parts = TAG.split(visible(html))
    # Where no element is marked as the article, a named part may be what holds it.
    large = set() if any(map(ARTICLE_START.match, parts[1::2])) else large_parts(parts)

    def close() -> Iterator[tuple[str, int, bool]]:
        nonlocal linked, line_breaks
        line_breaks = 0
        joined = "".join(text)
        text.clear()
        found = " ".join((unescape(joined) if "&" in joined else joined).split())
        if found:
            yield found, linked, in_article > 0
        linked = 0

    for i, part in enumerate(parts):
        if not i % 2:
            if part and not skipped:
                text.append(part)
                if not part.isspace():
                    line_breaks = 0
                if in_link:
                    linked += len(part.strip())
            continue
        name = NAME.match(part)
        name = name[1].lower() if name else ""
        ends = part[1] == "/"
        if skipped:
            if name == skipped and not part.endswith("/>"):
                depth += -1 if ends else 1
            article = name in ARTICLE
            if article and (own_articles if ends else seen_article):
                own_articles += -1 if ends else 1
                article = False
            # An unclosed part ends with what holds it, or where the article begins.
            if not depth or name in ("body", "html") or article:
                skipped = ""
            if skipped or not article:
                continue
        if name == "a":
            in_link = not ends
        elif name == "br":
            text.append(" ")
            line_breaks += 1
            if line_breaks == 2:
                yield from close()
        elif name and name not in INLINE:
            yield from close()
            in_link = False
            if name in ARTICLE:
                in_article = max(0, in_article + (-1 if ends else 1))
        if name and not ends and name not in ("body", "html", "br", "img", "hr", "input", "meta", "link"):
            if name in ARTICLE:
                # Readers' comments can be articles of their own.
                named = seen_article and any(COMMENT & set(x.lower().split()) for x in labels(part))
                seen_article = True
            else:
                named = i not in large and any(map(names_other_part, labels(part)))
            if name in ASIDE or name == "header" and not in_article or named:
                yield from close()
                skipped, depth, own_articles = name, 1, 0
    yield from close()


def looks_like_text(text: str, linked: int, in_article: bool) -> bool | None:
    """First pass: True for text, False for boilerplate, None when left open."""
    if linked > MAX_LINK_DENSITY * len(text):
        return False
    if len(text) < SHORT_CHARS:
        return None
    words = text.lower().split()
    if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= MIN_STOP_DENSITY * len(words):
        return True
    return None if in_article else False


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by an empty line; empty if none."""
    found = list(blocks(html or ""))
    labels = [looks_like_text(*block) for block in found]
    inside = [in_article for _, _, in_article in found]
    # Nearest decided label before and after each block, with the distance in blocks.
    # Seen from inside an article, its border counts as text.
    size = len(found)
    before, after = [(size, None)] * (size + 1), [(size, None)] * (size + 1)
    for i in range(size):
        j = size - 1 - i
        if inside[i] and not (i and inside[i - 1]):
            before[i] = (1, True)
        if inside[j] and not (i and inside[j + 1]):
            after[j + 1] = (1, True)
        before[i + 1] = (1, labels[i]) if labels[i] is not None else (before[i][0] + 1, before[i][1])
        after[j] = (1, labels[j]) if labels[j] is not None else (after[j + 1][0] + 1, after[j + 1][1])
    kept = []
    for i, (text, _, in_article) in enumerate(found):
        label = labels[i]
        if label is None:
            sides = sorted((side for side in (before[i], after[i + 1]) if side[1] is not None), key=lambda s: s[0])
            nearest = {label for distance, label in sides if distance == sides[0][0]}
            # In an article, only boilerplate on both sides speaks against a block.
            label = any(label for _, label in sides) if in_article else nearest == {True}
        if label:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``
    (page_id, url, html).

    A null or empty page has an empty text; repeated rows are returned as often
    as they occur; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(columns).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extract_main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every stored page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
