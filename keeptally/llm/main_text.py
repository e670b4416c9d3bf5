"""Take the main text out of web pages.

A page is cut into flat blocks of text at its block elements. Each block is judged by its number
of words and the share of them in links, by the same figures of the blocks before and after it, and
by what the elements around it say they are. A decision tree makes the judgement; it is grown from
a small table of labelled blocks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.llm.text import send_batches_of, slices

# Blocks labelled by hand, one a line. The figures are words and percent of them in links: of the
# block, of the one before and of the one after. Then follows whether it is main text if nothing is
# known of the elements around it, if they are an article, and if they are page furniture such as a
# menu or an advert.
LABELLED_BLOCKS = """
   1 100    0   0    1 100   no  no  no
   1 100    1 100    1 100   no  no  no
   2 100    1 100    2 100   no  no  no
   3 100    2 100   12   0   no  no  no
   6 100    5 100    6 100   no  no  no
   8 100    7 100    0   0   no  no  no
  12 100   15 100   10 100   no  no  no
  15  80   20 100   18 100   no  no  no
  30  70   12 100   25  70   no  no  no
   5   0    1 100    2 100   no yes  no
   2   0    0   0    1 100   no yes  no
   4   0    2 100    0   0   no yes  no
   3   0    4   0    2 100   no yes  no
   8   0    5 100   10 100   no yes  no
   6  40    3 100    4 100   no yes  no
   5   0    3   0    0   0   no yes  no
   1   0    2   0    1   0   no yes  no
   7  30   40   0    0   0   no yes  no
   9   0   60   0    0   0   no yes  no
   1 100   40   0   50   0  yes yes  no
   4  50   50   0   60   0  yes yes  no
  12 100   70   0   60   0  yes yes  no
  10   0    6 100   90   0  yes yes  no
   8   0    0   0   60   0  yes yes  no
   6   0    2 100   45   0  yes yes  no
   5   0   70   0   65   0  yes yes  no
   3   0   45   0   50   0  yes yes  no
  12   0   60   0   30   0  yes yes  no
  25   0   40   0    6   0  yes yes  no
  60   0    8   0   70   0  yes yes  no
  35   5   50   0   40   0  yes yes  no
  50  10    0   0    0   0  yes yes  no
  80   0    3 100   60   0  yes yes  no
  90   0   10   0    5   0  yes yes  no
 120   0   90   0    5 100  yes yes  no
 200   1    1 100    2 100  yes yes  no
 300   0  200   0    0   0  yes yes  no
  40   0   30  10   35   0  yes yes  no
"""

# Elements whose content is never shown as text, or belongs to a form's controls.
HIDDEN = {"script", "style", "head", "title", "noscript", "template", "svg", "math", "iframe",
          "object", "select", "datalist", "textarea", "button", "canvas", "audio", "video"}
# Elements that end with their text; all others but block elements are read as part of the line.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details",
          "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "menu", "nav",
          "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
ARTICLE = {"article", "main"}
FURNITURE = {"nav", "aside", "footer", "form", "menu", "dialog"}
# Words of class, id and role attributes that name page furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright",
    "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "related", "replies", "respond", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]{0,4096}+\"|'[^']{0,4096}+'|[\"'])*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
DEPTH = 6


@dataclass
class Tree:
    """A decision tree: a leaf has a verdict, an inner node a figure, a limit and two branches."""

    verdict: bool
    figure: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def judge(self, blocks: np.ndarray) -> np.ndarray:
        """Verdict for every row of figures."""
        if self.low is None or self.high is None:
            return np.full(len(blocks), self.verdict)
        high = blocks[:, self.figure] > self.limit
        out = np.empty(len(blocks), bool)
        out[high], out[~high] = self.high.judge(blocks[high]), self.low.judge(blocks[~high])
        return out


def grow(blocks: np.ndarray, main: np.ndarray, depth: int = DEPTH) -> Tree:
    """Grow a tree by the cut that leaves the purest halves, until they are pure."""
    tree = Tree(bool(main.mean() >= 0.5) if len(main) else False)
    if not depth or main.all() or not main.any():
        return tree
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    best = None
    for figure in range(blocks.shape[1]):
        values = np.unique(blocks[:, figure])
        for limit in (values[1:] + values[:-1]) / 2:
            high = blocks[:, figure] > limit
            mixed = impurity(main[high]) + impurity(main[~high])
            if best is None or mixed < best[0] - 1e-12:
                best = mixed, figure, limit, high
    if best is None:
        return tree
    _, figure, limit, high = best
    return Tree(tree.verdict, figure, float(limit), grow(blocks[~high], main[~high], depth - 1),
                grow(blocks[high], main[high], depth - 1))


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Figures and labels of the table above, once for each of the three surroundings."""
    rows = [line.split() for line in LABELLED_BLOCKS.strip().splitlines()]
    blocks = [(*map(float, row[:6]), around) for around in range(3) for row in rows]
    return np.array(blocks), np.array([row[6 + around] == "yes" for around in range(3) for row in rows])


def surroundings(tag: str, attributes: str, outer: int) -> int:
    """What an element says about the text in it: 2 for furniture, 1 for an article, else 0.

    Furniture stays furniture whatever it holds; a header is furniture unless an article holds it.
    """
    if outer == 2 or tag in FURNITURE or (tag == "header" and not outer):
        return 2
    if attributes and tag not in ("body", "html"):
        for named in NAMED.findall(attributes):
            if FURNITURE_NAMES.intersection(re.split(r"[^a-z]+", "".join(named).lower())):
                return 2
    return 1 if tag in ARTICLE else outer


def blocks_of(html: str) -> list[tuple[str, int, int, int]]:
    """Text blocks of a page: (text, words, words in links, surroundings).

    Missing end tags do no harm: an end tag closes all that is open inside its element, one without
    a start is skipped. Comments, scripts and form controls are no text.
    """
    found: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked = link = 0
    open_ones: list[tuple[str, int]] = []
    around = at = 0

    def close_block() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), around))
        parts.clear()
        linked = 0

    end = len(html)
    while at < end:
        start = html.find("<", at)
        match = TAG.match(html, start) if start >= 0 else None
        stop = start if match else (start + 1 if start >= 0 else end)
        if stop > at:
            parts.append(html[at:stop])
            if link:
                linked += len(html[at:stop].split())
        if not match:
            at = stop
            continue
        at, closing, tag = match.end(), match[1], (match[2] or "").lower()
        if tag in HIDDEN and not closing and not match[3].endswith("/"):
            ended = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            if tag == "head" and not ended:
                ended = re.compile("(?=<body)", re.I).search(html, at)
            at = ended.end() if ended else end
            parts.append(" ")
        elif tag == "a":
            link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
            link = 0
            if closing:
                for depth in range(len(open_ones) - 1, -1, -1):
                    if open_ones[depth][0] == tag:
                        around = open_ones[depth][1]
                        del open_ones[depth:]
                        break
            elif tag not in EMPTY:
                if tag in ("p", "li") and open_ones and open_ones[-1][0] == tag:
                    around = open_ones.pop()[1]
                open_ones.append((tag, around))
                around = surroundings(tag, match[3], around)
    close_block()
    return found


def figures(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """What the tree is asked about each block of a page."""
    own = np.array([(words, 100 * linked / words) for _, words, linked, _ in blocks], float)
    around = np.array([[b[3]] for b in blocks], float)
    edge = np.zeros((1, 2))
    return np.hstack((own, np.vstack((edge, own[:-1])), np.vstack((own[1:], edge)), around))


def main_text(html: str, tree: Tree) -> str:
    """Blocks of main text in page order, one a line."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    return "\n".join(b[0] for b, main in zip(blocks, tree.judge(figures(blocks))) if main)


def extract(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every whole page, in a column that replaces any of that name.

    White space inside a block becomes one space and blocks are joined by line feeds. Null and
    empty pages, and those without main text, give an empty text. Repeated rows are read each.
    """
    send_batches_of(df)
    tree = grow(*labelled_blocks())

    def of_batch(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page, tree) for part in slices(column) for page in part], pa.string())

    return df.withColumn(text, F.arrow_udf(of_batch, "string")(F.col(html)))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
