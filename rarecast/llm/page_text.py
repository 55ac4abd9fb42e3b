"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into blocks of text at its block-level tags. Tags and attribute words of a block's
ancestors and the look of its text are the features; neighbouring blocks influence each other. The
field is trained on labelled pages composed from common page parts, and decoded by Viterbi.
"""

from __future__ import annotations

import functools
import html
import math
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.corpus import read, whole_text

# A quoted value starts behind "=" and may hold "<" and ">". A tag without its ">" is matched up to the
# next "<", so that no part of a page is searched twice; it counts as text.
QUOTED = r"=\s*+(?:\"[^\"]*+\"|'[^']*+')"
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|title|svg|select|iframe)\b(?:{QUOTED}|[^>])*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)((?:{QUOTED}|=\s*+[^\s\"'<>][^\s<>]*+|[^<>])*+)(>?)"
    r"|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(rf"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|{QUOTED}", re.I)
WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track".split())
CLOSED_BY_ITSELF = frozenset("li dt dd tr td th option".split())


def blocks(page: str) -> list[tuple[str, list[str]]]:
    """(text, features) of each leaf block with text, in page order."""
    found: list[tuple[str, list[str]]] = []
    stack: list[tuple[str, list[str]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, [f for _, own in stack for f in own] + looks(text, linked, stack)))

    for match in TAG.finditer(page):
        if match[3] and not match[5]:
            continue
        if match.start() > at:
            parts.append(page[at:match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not match[2] if tag == "a" else in_link
            continue
        finish()
        parts, linked, in_link = [], 0, False
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID:
            if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in CLOSED_BY_ITSELF):
                stack.pop()
            words = [w for values in NAMES.findall(match[4]) for w in WORD.findall("".join(values).lower())]
            stack.append((tag, [f"<{tag}", *(f"#{w}" for w in words)]))
    parts.append(page[at:])
    finish()
    return found


def looks(text: str, linked: int, stack: list) -> list[str]:
    """Features of a block's own tag and text."""
    return [f"own={stack[-1][0] if stack else ''}", f"words={min(6, (text.count(' ') + 1).bit_length())}",
            f"links={min(4, round(4 * linked / len(text)))}", f"stop={text[-1] in '.!?:'}",
            f"rights={'©' in text or 'ights reserved' in text}"]


class Field:
    """Two labels, 1 for main text. A label 1 scores the sum of its features' weights, a label 0 none."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, page: list[list[str]]) -> list[float]:
        return [sum([self.weights.get(f, 0.0) for f in features]) for features in page]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The best labels of a page's blocks, by Viterbi."""
        steps, best, back = self.steps, (0.0, 0.0), []
        for i, score in enumerate(self.scores(page)):
            ways = [[best[a] + (steps[a][b] if i else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(w[1] > w[0]) for w in ways])
            best = max(ways[0]), max(ways[1]) + score
        label, labels = int(best[1] > best[0]), []
        for chosen in reversed(back):
            labels.append(label)
            label = chosen[label]
        return labels[::-1]

    def learn(self, page: list[list[str]], labels: list[int], rate: float, decay: float) -> None:
        """One gradient step on the log-likelihood of a labelled page."""
        scores, steps = self.scores(page), self.steps
        forward, backward = [(0.0, scores[0])], [(0.0, 0.0)]
        for score in scores[1:]:
            f = forward[-1]
            forward.append(tuple(log_sum(f[0] + steps[0][b], f[1] + steps[1][b]) + b * score for b in (0, 1)))
        for score in scores[:0:-1]:
            g = backward[-1]
            backward.append(tuple(log_sum(steps[a][0] + g[0], steps[a][1] + score + g[1]) for a in (0, 1)))
        backward.reverse()
        total = log_sum(*forward[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(page)):
            change[labels[i - 1]][labels[i]] += 1
            for a in (0, 1):
                for b in (0, 1):
                    change[a][b] -= math.exp(forward[i - 1][a] + steps[a][b] + b * scores[i] + backward[i][b] - total)
        for features, label, f, g in zip(page, labels, forward, backward):
            slope = label - math.exp(f[1] + g[1] - total)
            for name in features:
                old = self.weights.get(name, 0.0)
                self.weights[name] = old + rate * (slope - decay * old)
        self.steps = [[steps[a][b] + rate * change[a][b] / len(page) for b in (0, 1)] for a in (0, 1)]


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


# Parts of made-up training pages. L is a list of links, S a short phrase, P paragraphs.
OTHER_PARTS = """
<nav><ul>L</ul></nav>|<div class="menu">L</div>|<ul id="main-navigation" class="nav navbar">L</ul>
<header><p>S</p>L</header>|<div class="header banner" role="banner">S</div>|<div class="breadcrumb">L</div>
<aside>P</aside>|<div class="sidebar widget">P</div>|<aside class="related-posts"><h3>S</h3><ul>L</ul></aside>
<div class="ad">S</div>|<div class="ad">P</div>|<div class="advert sponsored promo">P</div>|<section class="ads advertisement">S</section>
<div class="cookie-notice">P</div>|<div id="cookie-consent" class="notice banner"><p>S</p></div>|<div class="alert popup modal">P</div>
<form class="search"><label>S</label><input><button>S</button></form>|<form id="newsletter-signup subscribe"><p>P</p><button>S</button></form>
<section id="comments"><h3>S</h3><div class="comment">P</div><div class="comment">P</div></section>
<article class="comment reply"><p>P</p></article>|<div class="comments-area"><ol class="comment-list"><li>P</li></ol></div>
<div class="share social">L</div>|<div class="author-tags meta">L</div>
"""
END_PARTS = """
<footer>&copy; S</footer>|<footer><p>S</p>L</footer>|<div class="footer copyright">&copy; S. All rights reserved.</div>|<footer>P</footer>
"""
MAIN_PARTS = """
<article>M</article>|<main>M</main>|<main><article class="post">M</article></main>|<div class="content">M</div>
<div class="post entry-content">M</div>|<div id="article-body" class="story text">M</div>|<div id="main" role="main">M</div>
<div class="page wrapper"><div>M</div></div>|<article><div class="body">M</div></article>|<article>M</article>
"""


def parts_of(text: str) -> list[str]:
    return [part for line in text.split("\n") for part in line.split("|") if part]


def labelled_page(draw: random.Random) -> tuple[list[list[str]], list[int]]:
    """Features and labels of the blocks of one composed page."""
    main: set[str] = set()

    def phrase(low: int, high: int) -> str:
        words = ["".join(draw.choices("abcdefghilmnoprstuv", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high))]
        return " ".join(words).capitalize() + draw.choice(["", ".", ".", ".", "!"])

    def fill(part: str) -> str:
        links = lambda: "".join(f'<li><a href="/{i}">{phrase(1, 3)}</a></li>' for i in range(draw.randint(2, 7)))
        paragraphs = lambda: "".join(f"<p>{phrase(3, 40)}</p>" for _ in range(draw.randint(1, 3)))
        values = {"L": links, "S": lambda: phrase(1, 8), "P": paragraphs}
        return re.sub(r"\b[LSP]\b(?![^<]*>)|(?<=>)[LSP](?=<)", lambda m: values[m[0]](), part)

    def body() -> str:
        pieces = []
        for i in range(draw.randint(1, 14)):
            text = phrase(1, 9) if draw.random() < 0.25 else phrase(6, 90)
            main.add(text)
            shape = draw.choice(["<p>{}</p>"] * 6 + ["<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>",
                                                     "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<div>{}</div>"])
            pieces.append((shape if i else draw.choice(["<h1>{}</h1>", shape])).format(text))
            if draw.random() < 0.05:
                pieces.append(fill(draw.choice(parts_of(OTHER_PARTS))))
        return "".join(pieces)

    other = lambda most: "".join(fill(p) for p in draw.sample(parts_of(OTHER_PARTS), draw.randint(0, most)))
    page = (other(4) + draw.choice(parts_of(MAIN_PARTS)).replace("M", body()) + other(3)
            + fill(draw.choice(parts_of(END_PARTS))) * (draw.random() < 0.9))
    found = blocks(f"<html><body>{page}</body></html>")
    return [features for _, features in found], [int(text in main) for text, _ in found]


@functools.lru_cache(maxsize=1)
def trained_field(pages: int = 600, passes: int = 4, seed: int = 7) -> Field:
    """A field trained on ``pages`` composed pages."""
    draw, field = random.Random(seed), Field()
    examples = [labelled_page(draw) for _ in range(pages)]
    for turn in range(passes):
        for features, labels in examples:
            if features:
                field.learn(features, labels, 0.1 / (1 + turn), 0.001)
    return field


def main_text(field: Field, page: str) -> str:
    """The blocks labelled as main text, joined by spaces."""
    found = blocks(page)
    labels = field.decode([features for _, features in found])
    return " ".join(text for (text, _), label in zip(found, labels) if label)


def extractor(spark: SparkSession, field: Field | None = None):
    """A column function from HTML to main text."""
    shared = spark.sparkContext.broadcast(field or trained_field())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(shared.value, p) for p in pages], dtype=object)

    return extract


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page. A null or empty page, or one without such text, gives an empty text."""
    texts = read(spark, folder, "pages").select("page_id", "url", extractor(spark)(whole_text("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
