"""Main text of web pages by scoring the element tree.

Each paragraph gives points for its length and commas to the elements that
hold it, fewer the further up. An element's points are discounted by the
share of its text that is links. The best element tells where the article is:
all text of the ``article`` or ``main`` around it counts, whatever its score.
Without such an element, the article reaches up as far as links stay few.

Menus, adverts and the like are left out by their tag, class, id or role. Names
alone mislead, as a layout may be named after its sidebar and a form may hold
the whole page: an element that has most of the page's text stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is plain characters up to their end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_DROPPED = _RAW | {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "object", "canvas"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A start tag of the key ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_ENDS |= {t: {"p"} for t in ("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "menu nav ol p pre section table ul").split()}
#: Words in a class, id or role that mark page furniture.
_FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
              "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
              "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup",
              "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
              "sponsor", "sponsored", "subscribe", "toolbar"}
#: Of these, words that mark what readers wrote.
_READERS = {"comment", "comments", "disqus", "replies"}
#: Words that mark a header as the site's and not the article's.
_SITE = {"banner", "masthead", "site", "top"}
#: First words of names that say what a layout has: no furniture themselves.
_LAYOUT = re.compile(r"\b(?:has|no|with|without|hide|show)-[\w-]+")
#: Elements that stand for a page's main part.
_MAIN = {"article", "main", "h1"}
#: Points that an element has before its paragraphs count.
_START = {"article": 25, "main": 15, "div": 5, "section": 5, "pre": 3, "td": 3, "blockquote": 3, "ol": -3, "ul": -3, "dl": -3}
#: Elements that belong to the article beside them at any length.
_BESIDE = {"article", "main", "p", "h1", "h2", "h3", "h4", "h5", "h6"}


def _names(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    if "=" not in attributes:
        return set()
    words = " ".join("".join(x) for x in _NAMES.findall(attributes))
    words = _LAYOUT.sub("", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower())
    return {"widget"} if "widget" in words.split() else set(re.split(r"[^a-z]+", words))


def _is_hidden(attributes: str) -> bool:
    return "hidden" in attributes and bool(re.search(r"(?<![-\w=\"'])hidden(?![-\w])", re.sub(r"""=\s*("[^"]*"|'[^']*')""", "", attributes)))


def _mark(tag: str, attributes: str, inside: bool) -> str:
    """What an element looks like: ``readers``, ``header``, ``furniture`` or, if it looks like content, nothing."""
    if tag in ("html", "body", "main"):
        return ""
    names = _names(attributes)
    if names & _READERS:
        return "readers"
    if tag == "header" and not inside:
        return "furniture" if names & (_FURNITURE | _SITE) else "header"
    return "furniture" if tag == "form" or tag != "article" and names & (_FURNITURE | {"widget"}) else ""


class _Tree:
    """Elements in page order, what they look like, and the text runs they hold; what is never shown as text is left out."""

    def __init__(self, page: str) -> None:
        self.tags, self.parents, self.marks, self.runs = ["html"], [-1], [""], []
        stack, dropped, at = [0], 0, 0  # dropped: depth of the stack at which furniture began
        while at < len(page):
            found = _TAG.search(page, at)
            if not dropped:
                self.runs.append((stack[-1], page[at: found.start() if found else len(page)]))
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                open_at = next((i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag), 0)
                if open_at:
                    del stack[open_at:]
                    dropped = dropped if dropped < len(stack) else 0
            elif tag in _VOID:
                if not dropped and tag in ("br", "hr"):
                    self.runs.append((stack[-1], " "))
            elif tag in _RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                ends = _ENDS.get(tag, ())
                for i in range(len(stack) - 1, 0, -1):
                    kind = self.tags[stack[i]]
                    if kind in ends:
                        del stack[i:]
                        dropped = dropped if dropped < len(stack) else 0
                    elif kind not in _INLINE:
                        break
                inside = any(self.tags[i] in ("article", "main") for i in stack)
                self.tags.append(tag)
                self.parents.append(stack[-1])
                stack.append(len(self.tags) - 1)
                self.marks.append(_mark(tag, found[3], inside))
                if not dropped and (tag in _DROPPED or _is_hidden(found[3])):
                    dropped = len(stack) - 1


def _left_out(tree: _Tree) -> list[bool]:
    """Elements that are furniture by their name and by the share of text in them; what lies in them goes with them."""
    n = len(tree.tags)
    own, main = [0] * n, [tag in _MAIN and not mark for tag, mark in zip(tree.tags, tree.marks)]
    for i, text in tree.runs:
        own[i] += len(text.strip())
    written, kept, gone = own[:], own[:], [bool(mark) for mark in tree.marks]
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        if tree.marks[i] != "readers" or main[i]:
            written[up] += written[i]
            main[up] = main[up] or main[i]
    for i in range(n - 1, 0, -1):
        if tree.marks[i] == "readers":
            gone[i] = not main[i]
        elif gone[i]:
            gone[i] = kept[i] <= (0.5 if main[i] else 0.9) * written[0]
        if not gone[i]:
            kept[tree.parents[i]] += kept[i]
    return gone


def _spread(tree: _Tree, gone: list[bool]) -> list[bool]:
    gone = gone[:]
    for i in range(1, len(gone)):
        gone[i] = gone[i] or gone[tree.parents[i]]
    return gone


def _own_header(tree: _Tree, i: int, best: int, links: int) -> bool:
    """Whether a header is that of the text in ``best``: beside or in it, with a heading and without a menu."""
    up = tree.parents[i]
    if tree.marks[i] != "header" or links > 1 or up not in (best, tree.parents[best]) or tree.tags[up] in ("html", "body"):
        return False
    inside = {i}
    for k in range(i + 1, len(tree.tags)):
        if tree.parents[k] not in inside:
            break
        inside.add(k)
    return any(tree.tags[k] in ("h1", "h2", "h3") for k in inside)


def main_text(page: str | None) -> str:
    """The article of one page as blocks joined by single spaces; empty if it has no text."""
    tree = _Tree(page or "")
    n = len(tree.tags)
    own = [""] * n
    block = [0] * n  # the element itself, or the block that holds an inline element
    for i in range(1, n):
        block[i] = block[tree.parents[i]] if tree.tags[i] in _INLINE else i
    linked, length, points = [0] * n, [0] * n, [0.0] * n
    links = [int(tag == "a") for tag in tree.tags]
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[tree.parents[i]] or tree.tags[i] == "a"
    left_out = _left_out(tree)
    gone = _spread(tree, left_out)
    runs, blocks = [], {}
    for i, text in tree.runs:
        text = html.unescape(text) if "&" in text else text
        runs.append((i, text))
        if gone[i]:
            continue
        size = len(text.strip())
        length[i] += size
        linked[i] += size * in_link[i]
        if size:
            blocks.setdefault(block[i], []).append(text)
    for i in range(n - 1, 0, -1):
        length[tree.parents[i]] += length[i]
        linked[tree.parents[i]] += linked[i]
        links[tree.parents[i]] += links[i]
    for i, texts in blocks.items():
        size, commas = sum(map(len, texts)), sum(t.count(",") + t.count("、") + t.count("，") for t in texts)
        given, up, step = 1 + commas + size / 100, i if tree.tags[i] in ("div", "td", "article", "main", "body") else tree.parents[i], 0
        while up >= 0 and step < 5:
            points[up] += given / (1, 2, 6, 9, 12)[step]
            up, step = tree.parents[up], step + 1
    if not blocks:
        return ""
    score = [(p + _START.get(t, 0)) * (1 - k / s) if p and s else 0.0 for p, t, k, s in zip(points, tree.tags, linked, length)]
    best = max(range(n), key=lambda i: (score[i], -i))
    headers = {i for i in range(n) if left_out[i] and _own_header(tree, i, best, links[i])}
    gone = _spread(tree, [x and i not in headers for i, x in enumerate(left_out)])
    path = [best]
    while tree.parents[path[-1]] >= 0:
        path.append(tree.parents[path[-1]])
    marked = [i for i in path if tree.tags[i] in ("article", "main")]
    top = marked[-1] if marked else next((i for i in reversed(path) if linked[i] < 0.25 * length[i]), best)
    above = set() if marked else set(path[1:])
    keep = [False] * n
    for i in range(n):
        up = tree.parents[i]
        beside = i == top or i in headers or up == tree.parents[top] >= 0 and (
            score[i] >= max(10.0, 0.2 * score[best]) or tree.tags[i] in _BESIDE and length[i] and linked[i] < 0.25 * length[i])
        # Several links and hardly any other text, outside the best element: a menu without a name.
        menu = up in above and i not in above and i != best and links[i] > 2 and linked[i] > 0.8 * length[i]
        keep[i] = not gone[i] and (beside or up >= 0 and keep[up] and not menu)
    parts, last = [], -1
    for i, text in runs:
        if keep[i]:
            if block[i] != last:
                parts.append(" ")
            parts.append(text)
            last = block[i]
    return " ".join("".join(parts).split())


def extract_articles(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded and white space becomes single spaces.
    A page that is null, empty or without text gives an empty text. Repeated
    rows are kept; further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
