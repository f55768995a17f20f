"""The main text of web pages, chosen by tag-path ratios.

A page is read as text nodes, each under its path of tags from the root (with class names). Per
path, text length and punctuation are summed over its nodes. A path's ratio is its mean text
length, raised by its punctuation. Ratios are smoothed with those of paths under the same parent,
fused with what tags and class names say (articles count more; menus, headers, footers, adverts
and the like not at all), and paths above a share of the page's best ratio are its content. An article
or main element is content as a whole, with its short sections and headings, or not at all.

NULL and empty pages give an empty text. Broken markup is read leniently: unclosed elements end
with their parent, stray end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_functions import per_text

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>|[^<]+|<""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub "
    "sup time tt u var wbr".split()
)
#: Elements that end an open element of the same kind in the same parent.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
SIBLINGS |= {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCKS_IN_P = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
CONTAINERS = {"article", "aside", "body", "div", "footer", "header", "main", "nav", "section"}
APART = set("nav footer aside form button select menu dialog head title label".split())
#: Words that name such an element, and words that may stand beside them in its name.
APART_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|menu|nav\w*|newsletter|notice|popup"
    r"|promo\w*|related|replies|reply|share|sidebar|social|sponsor\w*|subscribe|widget|complementary|contentinfo"
    r"|search|disqus)"
)
BESIDE_WORDS = (
    r"(?:site|page|main|primary|secondary|top|bottom|left|right|box|bar|block|list|section|area|links?|buttons?|form"
    r"|posts?|articles?|items?|thread|container|wrap|wrapper|inner|user|reader|\d+)"
)
APART_NAME = re.compile(
    rf"(?<!\S)(?:{BESIDE_WORDS}[_-]+)*{APART_WORDS}(?:[_-]+(?:{APART_WORDS}|{BESIDE_WORDS}))*(?!\S)", re.I
)
MAIN = {"article", "main"}
PUNCTUATION = re.compile(r"[.,;:!?。，،]")
CONTENT_SHARE = 0.2
#: Characters that a punctuation mark counts for.
MARK_LENGTH = 20

Path = tuple[str, ...]


def text_nodes(page: str, forms_apart: bool = True) -> Iterator[tuple[Path, bool, str, bool]]:
    """Text nodes in page order: (tag path, stands apart, text, begins a new block).

    The page's first article or main element does not stand apart because of a form or a name around it.
    """
    seen_main = False
    tags: list[str] = []
    names: list[str] = []
    apart: list[bool] = []
    new_block = True
    for match in TOKEN.finditer(page):
        piece, tag = match[0], (match[3] or "").lower()
        if not tag:
            if match[1] or piece[0] == "<" and len(piece) > 1:
                continue
            yield tuple(names), bool(apart and apart[-1]), html.unescape(piece), new_block
            new_block = False
            continue
        new_block |= tag not in INLINE
        if match[2]:
            if tag in tags:
                while tags.pop() != tag:
                    names.pop(), apart.pop()
                names.pop(), apart.pop()
            continue
        if tag in VOID:
            continue
        closes = SIBLINGS.get(tag, set()) | ({"p"} if tag in BLOCKS_IN_P else set())
        for k in range(len(tags) - 1, -1, -1):
            if tags[k] in closes:
                del tags[k:], names[k:], apart[k:]
                break
            if tags[k] in CONTAINERS or tags[k] in ("ul", "ol", "table", "dl"):
                break
        named = [(m[0][:2].lower() == "id", "".join(m.groups(""))) for m in NAMES.finditer(match[4])]
        name = " ".join(value for _, value in named)
        kind = " ".join(value for is_id, value in named if not is_id)  # an id sets one element apart from its like
        inside = bool(apart and apart[-1])
        if tag in MAIN and not seen_main:
            seen_main, inside = True, bool(APART - {"form"} & set(tags))
        page_header = tag == "header" and not MAIN & set(tags)
        tags.append(tag)
        names.append(f"{tag}.{kind}" if kind else tag)
        by_tag = page_header or tag in APART and (forms_apart or tag != "form")
        apart.append(inside or by_tag or bool(APART_NAME.search(name) and tag not in ("html", "body")))


def content_paths(nodes: list[tuple[Path, bool, str]]) -> set[Path]:
    """The paths whose smoothed and fused ratio is near the page's best."""
    length: dict[Path, int] = defaultdict(int)
    count: dict[Path, int] = defaultdict(int)
    marks: dict[Path, int] = defaultdict(int)
    for path, apart, text in nodes:
        if not apart:
            length[path] += len(text)
            count[path] += 1
            marks[path] += len(PUNCTUATION.findall(text))
    ratio = {p: (length[p] + MARK_LENGTH * marks[p]) / count[p] for p in length}

    def main_part(path: Path) -> Path:
        """The path's outermost article or main element; empty outside of them."""
        return next((path[: k + 1] for k, name in enumerate(path) if name.split(".")[0] in MAIN), ())

    def parent(path: Path) -> Path:
        blocks = [k for k, name in enumerate(path) if name.split(".")[0] in CONTAINERS]
        return path[: blocks[-1] + 1] if blocks else ()

    total: dict[Path, float] = defaultdict(float)
    weight: dict[Path, int] = defaultdict(int)
    for p in ratio:
        total[parent(p)] += ratio[p] * length[p]
        weight[parent(p)] += length[p]
    fused = {}
    for p in ratio:
        smooth = (ratio[p] + total[parent(p)] / weight[parent(p)]) / 2
        fused[p] = smooth * (10 if main_part(p) else 1)
    best = max(fused.values(), default=0)
    chosen = {p for p, score in fused.items() if score >= CONTENT_SHARE * best}
    whole = {main_part(p) for p in chosen} - {()}
    return chosen | {p for p in fused if main_part(p) in whole}


def main_text(page: str) -> str:
    """The content nodes' text, white space folded, blocks joined by one space."""
    nodes = list(text_nodes(page))
    if all(apart or not text.strip() for _, apart, text, _ in nodes):
        nodes = list(text_nodes(page, forms_apart=False))  # a form around the whole page
    chosen = content_paths([(p, apart, t) for p, apart, t, _ in nodes if t.strip()])
    parts = []
    for path, apart, text, new_block in nodes:
        if new_block:
            parts.append(" ")
        if not apart and path in chosen:
            parts.append(text)
    return " ".join("".join(parts).split())


extract_main_text = per_text(lambda: main_text, "string", pa.string())


def main_texts(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per input row: its id and ``main_text`` (never NULL).

    Other columns take no part; repeated rows are kept; an empty table gives an empty result.
    """
    return pages.select(
        F.col(id_column), extract_main_text(F.col(html_column)).alias("main_text")
    )
