"""Extract the main text of web pages with a conditional random field over their text blocks.

A page is read into leaf blocks: runs of text between block-level tags. Each is described by its
ancestors' tags and class names and by its text. A linear-chain field learns from labelled pages
which blocks belong to the article, and Viterbi decoding picks the best labelling of a page.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import in_blocks

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+>|[^>]*(?:>|\Z))", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# What follows the name in a tag that ends in a slash; a slash at the end of a value without quotes belongs to the value.
_SELF_CLOSED = re.compile(r"""(?:"[^"]*"|'[^']*'|=\s*[^\s"'>][^\s>]*|/(?!>)|[^"'>/=]|=)*+/>""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNREAD = frozenset("script style noscript template svg iframe textarea select object canvas".split())
_BLOCKS = frozenset(
    "html head body title nav header footer aside main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption form fieldset button label blockquote pre figure figcaption address details summary hr center dialog menu".split()
)
_CLOSES_PARAGRAPH = _BLOCKS - {"button", "label"}
# What an ancestor can say about a block: tags, and parts of class, id and role names.
TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "title", "button", "li", "table", "p", "h1", "h2", "h3", "figure", "dialog", "menu", "blockquote", "pre")
NAMES = {
    "comment": r"comment|reply|replies|disqus|discussion", "advert": r"\bads?\b|advert|sponsor|promo|banner", "menu": r"\bnav|menu|breadcrumb|pagination|toolbar",
    "side": r"sidebar|side-|related|widget|recommend|popular|trending", "notice": r"cookie|consent|notice|alert|popup|modal|newsletter|subscribe|paywall",
    "foot": r"footer|copyright|legal", "head": r"header|masthead|topbar|logo", "share": r"share|social|author-bio|byline|meta|tags?\b", "content": r"content|article|post|entry|story|body|main",
}
_NAMED = [re.compile(pattern, re.I) for pattern in NAMES.values()]
HINTS = len(TAGS) + len(NAMES)
# Hints of whole sections: some tags, and all names.
SECTIONS = sum(1 << TAGS.index(tag) for tag in ("article", "main", "nav", "header", "footer", "aside", "dialog", "menu")) | (1 << HINTS) - (1 << len(TAGS))
WIDTH = 2 * HINTS + 9


def _own_hints(name: str, attributes: str) -> int:
    """What a tag's name, class, id and role say, as bits."""
    bits = 1 << TAGS.index(name) if name in TAGS else 0
    named = " ".join(m[1] for m in _NAMES.finditer(attributes))
    if named:
        for number, pattern in enumerate(_NAMED):
            bits |= bool(pattern.search(named)) << len(TAGS) + number
    return bits


def read_blocks(page: str) -> list[tuple[str, int, int]]:
    """Every block that has text: the text, its ancestors' hints as bits, and how many characters are links.

    Hints of ancestors that hold other sections have bits of their own: such an element is rather a
    frame than what its name says.
    """
    parents, hints = [0], [0]  # by element; the first stands for the page
    stack: list[tuple[str, int]] = [("", 0)]
    open_tags: Counter[str] = Counter()
    blocks, pieces, linked, at, in_link = [], [], 0, 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, stack[-1][1], linked))
        pieces.clear()
        linked = 0

    def enter(name: str, bits: int) -> None:
        parents.append(stack[-1][1])
        hints.append(bits)
        stack.append((name, len(hints) - 1))
        open_tags[name] += 1

    while at < len(page):
        mark = _MARKUP.search(page, at)
        text = html.unescape(page[at : mark.start() if mark else len(page)])
        if text:
            pieces.append(text)
            linked += len(text) * bool(in_link)
        if not mark:
            break
        at, name = mark.end(), (mark[2] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            finish()
        if mark[1]:
            if name == "a":
                in_link = 0
            while open_tags[name]:
                last = stack.pop()[0]
                open_tags[last] -= 1
                if last == name:
                    break
        elif name == "svg" and _SELF_CLOSED.match(mark[3]):
            continue  # only tags of HTML itself stay open in spite of the slash
        elif name in _UNREAD:
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
            enter(name, 0)
        elif name == "a":
            in_link = 1
        elif name == "br":
            pieces.append(" ")
        elif name in _BLOCKS and name not in _VOID:
            if stack[-1][0] == "p" and name in _CLOSES_PARAGRAPH:
                open_tags[stack.pop()[0]] -= 1
            enter(name, _own_hints(name, mark[3]))
    finish()
    is_frame = [False] * len(hints)
    for element in range(len(hints) - 1, 0, -1):
        is_frame[parents[element]] |= is_frame[element] or bool(hints[element] & SECTIONS)
    for element in range(1, len(hints)):
        hints[element] = hints[element] << HINTS * is_frame[element] | hints[parents[element]]
    return [(text, hints[element], linked) for text, element, linked in blocks]


def describe(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    features = np.zeros((len(blocks), WIDTH))
    for row, (text, bits, linked) in zip(features, blocks):
        size = len(text)
        row[: 2 * HINTS] = [(bits >> n) & 1 for n in range(2 * HINTS)]
        row[-9:] = [1, size < 25, 25 <= size < 100, size >= 100, linked > 0.5 * size, text[-1] in ".!?", "©" in text or "ights reserved" in text, text.isupper(), bits == 0]
    return features


class BlockField:
    """A chain of two labels, 1 for main text: weights of features and of neighbouring labels."""

    def __init__(self):
        self.look, self.pair = np.zeros((WIDTH, 2)), np.zeros((2, 2))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 250, rate: float = 8.0) -> BlockField:
        """Gradient ascent on the pages' likelihood; expected labels come from forward and backward sums."""
        length = max(len(labels) for _, labels in pages)
        looks, there = np.zeros((len(pages), length, WIDTH)), np.zeros((len(pages), length), bool)
        truth = np.zeros((len(pages), length, 2))
        for page, (features, labels) in enumerate(pages):
            looks[page, : len(labels)], there[page, : len(labels)] = features, True
            truth[page, np.arange(len(labels)), labels] = 1
        total = there.sum()
        for _ in range(rounds):
            power = np.exp(looks @ self.look - (looks @ self.look).max(2, keepdims=True)) * there[..., None] + ~there[..., None]
            step = np.exp(self.pair)
            ahead, behind = power.copy(), np.ones_like(power)
            for at in range(1, length):
                ahead[:, at] *= np.where(there[:, at, None], ahead[:, at - 1] @ step, 1)
                ahead[:, at] /= ahead[:, at].sum(1, keepdims=True)
            for at in range(length - 2, -1, -1):
                behind[:, at] = np.where(there[:, at + 1, None], (power[:, at + 1] * behind[:, at + 1]) @ step.T, 1)
                behind[:, at] /= behind[:, at].sum(1, keepdims=True)
            chance = ahead * behind
            chance = chance / chance.sum(2, keepdims=True) * there[..., None]
            joint = ahead[:, :-1, :, None] * step * (power * behind)[:, 1:, None, :]
            joint = joint / joint.sum((2, 3), keepdims=True) * there[:, 1:, None, None]
            self.look += rate * (np.einsum("ptf,ptl->fl", looks, truth - chance) / total - 1e-4 * self.look)
            self.pair += rate * ((np.einsum("pta,ptb->ab", truth[:, :-1], truth[:, 1:]) - joint.sum((0, 1))) / total - 1e-4 * self.pair)
        return self

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of all blocks together, by Viterbi's algorithm."""
        (stay0, rise), (fall, stay1) = self.pair.tolist()
        if not len(features):
            return []
        (score0, score1), *looks = (features @ self.look).tolist()
        came = []
        for look0, look1 in looks:
            from0, from1 = score0 + rise > score1 + stay1, score0 + stay0 >= score1 + fall
            score0, score1 = look0 + max(score0 + stay0, score1 + fall), look1 + max(score0 + rise, score1 + stay1)
            came.append((0 if from1 else 1, 0 if from0 else 1))
        labels = [int(score1 > score0)]
        for before in reversed(came):
            labels.append(before[labels[-1]])
        return labels[::-1]


# Parts of pages as tag, attributes and whether the text is the article's; training pages are made from them.
OUTSIDE = (
    ("nav", ""), ("nav", 'class="menu"'), ("header", ""), ("header", 'class="masthead"'), ("footer", ""), ("aside", ""), ("aside", 'class="related"'), ("form", ""), ("div", 'class="ad"'),
    ("div", 'id="sponsor"'), ("div", 'class="cookie-notice"'), ("div", 'class="sidebar"'), ("div", 'class="comments"'), ("section", 'id="comments"'), ("div", 'role="navigation"'),
    ("div", 'class="footer"'), ("div", 'class="share"'), ("div", 'class="newsletter popup"'), ("dialog", ""), ("div", 'class="breadcrumbs"'), ("ul", 'class="menu"'), ("div", 'class="header"'), ("menu", ""),
)
# Frames around a whole page or around the article and its neighbours, with names that say nothing about the text.
FRAMES = ("html", "body", "div", "div", "form", "section")
FRAME_NAMES = ("cookie-accepted", "has-menu", "with-header", "aspnetForm", "with-sidebar", "no-ads", "share-enabled", "page", "sticky-footer", "comments-open", "popup-closed", "nav-up", "content-wrap")
ARTICLES = (("article", ""), ("main", ""), ("div", 'class="content"'), ("div", 'id="story"'), ("article", 'class="post"'), ("section", 'class="entry"'), ("div", ""))


def labelled_pages(count: int = 400, seed: int = 9) -> list[tuple[str, list[int]]]:
    """Pages put together from the parts above with words of no meaning, and each block's label."""
    rng, pages = random.Random(seed), []

    def prose(least: int, most: int) -> str:
        words = " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(rng.randint(least, most)))
        return words.capitalize() + rng.choice([".", ".", "", "!"])

    def aside() -> tuple[str, list[int]]:
        tag, names = rng.choice(OUTSIDE)
        lines = [prose(1, rng.choice([3, 12, 60])) for _ in range(rng.randint(1, 4))]
        inner = rng.choice(["li", "p", "div", "h3"])
        linked = rng.random() < 0.4
        body = "".join(f"<{inner}>{f'<a href=x>{line}</a>' if linked else line}</{inner}>" for line in lines)
        return f"<{tag} {names}>{body}</{tag}>", [0] * len(lines)

    def framed(parts: list[tuple[str, list[int]]]) -> list[tuple[str, list[int]]]:
        tag = rng.choice(FRAMES)
        names = " ".join(rng.sample(FRAME_NAMES, rng.randint(1, 2)))
        return [(f'<{tag} {rng.choice(["class", "id"])}="{names}">', []), *parts, (f"</{tag}>", [])]

    for _ in range(count):
        parts = [(f"<title>{prose(2, 9)}</title>", [0]), *(aside() for _ in range(rng.randint(0, 4)))]
        tag, names = rng.choice(ARTICLES)
        body, labels = f"<{tag} {names}>", []
        for number in range(rng.randint(1, 9)):
            if number and rng.random() < 0.15:
                markup, zeros = aside()
                body, labels = body + markup, labels + zeros
            inner = "h1" if not number and rng.random() < 0.8 else rng.choice(["p", "p", "p", "p", "li", "h2", "blockquote", "td", "pre"])
            body, labels = body + f"<{inner}>{prose(1, rng.choice([4, 40, 120]))}</{inner}>", labels + [1]
        middle = [(body + f"</{tag}>", labels), *(aside() for _ in range(rng.randint(0, 2)))]
        parts += [*(framed(middle) if rng.random() < 0.3 else middle), *(aside() for _ in range(rng.randint(0, 2)))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            parts = framed(parts)
        pages.append(("".join(markup for markup, _ in parts), [label for _, part in parts for label in part]))
    return pages


def fit_blocks(pages: Iterable[tuple[str, list[int]]]) -> BlockField:
    """Learn from pages and the labels of their blocks in page order."""
    return BlockField().fit([(describe(read_blocks(page)), np.array(labels)) for page, labels in pages])


def main_text(page: str, field: BlockField) -> str:
    blocks = read_blocks(page)
    return "\n".join(text for (text, _, _), label in zip(blocks, field.decode(describe(blocks))) if label)


def extract_main_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """page_id, url, text and n_chars for every page. A null or empty page has an empty text; repeated
    rows are read each."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, "html"):
            texts = [main_text(page or "", field) for page in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
