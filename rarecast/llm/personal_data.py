"""Personal data by bootstrapped contextual extraction.

Strict formats (e-mail and IP addresses, card and phone numbers) give the seeds. The two words before
a seed are a lexical pattern. Patterns and the strings that follow them form a graph, which Spark
scores in turns: a pattern is as good as the share of its strings that are identifiers, and a string
as good as its best pattern. Patterns that end with high confidence discover identifiers in
unforeseen formats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import whitespace
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.components import saved
from rarecast.llm.corpus import marks, read, whole_text
from rarecast.session import stored

KINDS = ["email", "ip", "card", "phone"]

# An e-mail's domain. Its local part is read backwards from the "@", which keeps long runs linear.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?: |-)?[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
DOUBLED = [sum(divmod(2 * d, 10)) for d in range(10)]

WORD = re.compile(r"\S+")
MARKS = ".,;:!?\"'()[]{}<>*$%&#|" + whitespace
# Further words of a number: digits and number punctuation, on one line. Other marks may follow the last.
NUMBER_WORD = r"[^\S\r\n]+(?:[()+/.-]+[^\S\r\n]+)*[()+/.-]*[0-9](?:[0-9()+/-]|\.(?=[0-9]))*+"
MORE_NUMBER = re.compile(rf"(?:{NUMBER_WORD}(?!\S))*+(?:{NUMBER_WORD}(?=[].,;:!?\"'}}>*|]+(?!\S)))?+")
ROUNDS = 3
LEAST_SEEDS = 5
CONFIDENT = 0.8
MARK_BITS = 22
# A task forgets the links it has reported when there are more than these, which bounds its memory.
MOST_SEEN = 1_000_000


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(DOUBLED[int(d)] for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each match of the strict formats, in order.

    Matches of one kind do not overlap. One that fails its check is dropped, and the search goes on
    behind it.
    """
    found, last = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            last = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def context(text: str, start: int) -> str:
    """The two words before a position, in lower case; they may be as long as 64 characters."""
    return " ".join(text[max(0, start - 64):start].lower().split()[-2:])


def number_end(text: str, start: int, end: int) -> int:
    """Where the number ends whose first word is given: behind the number words that follow on its line.

    A word that does not belong to a number, or that ends a clause, ends there.
    """
    word = text[start:end]
    if (word[-1].isalnum() or word[-1] in "()+/-") and (word in ("(", "+") or any(c.isdigit() for c in word)):
        return MORE_NUMBER.match(text, end).end()
    return end


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without marks at its edges, but with a bracket whose partner is inside."""
    value = text[start:end].strip(MARKS)
    if not value:
        return start, start
    first = text.index(value, start)
    last = first + len(value)
    first -= first > start and text[first - 1] == "(" and value.count(")") > value.count("(")
    last += last < end and text[last] == ")" and value.count("(") > value.count(")")
    return first, last


def following(text: str, table: bytes, strict: list[tuple[int, int, int]] | None = None) -> Iterator[tuple[str, int, int, bool]]:
    """(pattern, start, end, seed) of each string that follows a pattern marked in ``table``.

    A number is one string with all its words, up to the next strict match. ``seed`` tells whether the
    string overlaps a strict match. Some of the patterns may only look marked.
    """
    previous, run, seen = "", 0, set()
    for match in WORD.finditer(text):
        if table[place(previous)]:
            pattern = context(text, match.start())
            if table[place(pattern)]:
                strict = strict_spans(text) if strict is None else strict
                if match.end() > run:
                    run, seen = number_end(text, *match.span()), set()
                if pattern not in seen:
                    seen.add(pattern)
                    stop = min((a for a, _, _ in strict if match.end() <= a < run), default=max(run, match.end()))
                    start, end = trimmed(text, match.start(), stop)
                    if start < end:
                        yield pattern, start, end, any(a < end and start < b for a, _, b in strict)
        previous = match[0].lower()


def place(words: str) -> int:
    return crc32(words.encode()) >> 32 - MARK_BITS


def marked(patterns: DataFrame) -> bytes:
    """A table of fixed size with a 1 at the places of all patterns and of their last words.

    It tells which strings can follow a pattern; the patterns themselves stay in their table.
    """
    both = F.array(*[F.encode(c, "UTF-8") for c in ("pattern", F.substring_index("pattern", " ", -1))])
    return marks(patterns.select(F.explode(both).alias("word")), "word", MARK_BITS)


def identifier_like(value: str) -> bool:
    return len(value) >= 5 and (sum(c.isdigit() for c in value) >= 3 or "@" in value[1:-1])


def induced_patterns(texts: DataFrame) -> DataFrame:
    """(pattern, kind) of each pattern with enough different seeds; the kind is that of most seeds."""
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(context(t, a), k, t[a:b]) for t in batch["text"] for a, k, b in strict_spans(t)]
            yield pd.DataFrame(rows, columns=["pattern", "kind", "value"])

    pairs = (texts.mapInPandas(seeds, "pattern string, kind int, value string").where("pattern != ''")
             .select("pattern", "kind", F.xxhash64("value").alias("value")).distinct())
    counts = pairs.groupBy("pattern", "kind").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SEEDS)
    most = counts.groupBy("pattern").agg(F.max(F.struct("n", (-F.col("kind")).alias("kind"))).alias("most"))
    return stored(most.select("pattern", (-F.col("most.kind")).alias("kind")), "induced-patterns")


def links(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, value, seed, like) for the strings that follow patterns.

    A task reports each link about once, however often it occurs: words that are common everywhere make
    patterns too, and a corpus repeats what follows those very often.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marked(patterns))

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                for pattern, start, end, seed in following(text, shared.value):
                    value = text[start:end]
                    link = hash((pattern, value, seed))
                    if link not in seen:
                        seen.add(link)
                        rows.append((pattern, value, seed, identifier_like(value)))
            yield pd.DataFrame(rows, columns=["pattern", "value", "seed", "like"])
            if len(seen) > MOST_SEEN:
                seen.clear()

    return texts.mapInPandas(edges, "pattern string, value string, seed boolean, like boolean")


def confident_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """The patterns that the scored graph leaves with high confidence."""
    if patterns.isEmpty():
        return patterns
    graph = saved(links(texts, patterns).groupBy("pattern", F.xxhash64("value").alias("value")).agg(
        F.max("seed").alias("seed"), F.max("like").alias("like")))
    return stored(patterns.join(trust(graph, patterns).where(F.col("trust") >= CONFIDENT), "pattern").select(patterns.columns),
                  "patterns")


def trust(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, trust): the mean score of the strings that follow each pattern, after some turns.

    ``graph`` has the links (pattern, value, seed, like). A seed scores 1 and a string unlike any
    identifier 0, so both are only counted. The others score 1 if they are a seed elsewhere, else as much
    as their best pattern.
    """
    sure = graph.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds"))
    sure = stored(sure.join(patterns.select("pattern"), "pattern"), "pattern-strings")
    seeds = graph.where("seed").select("value", F.lit(1.0).alias("known")).distinct()
    unsure = stored(graph.where("like and not seed").select("pattern", "value").join(patterns, "pattern", "left_semi")
                    .join(seeds, "value", "left"), "unsure-links")
    scores = unsure.select("value", F.coalesce("known", F.lit(0.0)).alias("score")).distinct()
    for turn in range(ROUNDS):
        if turn:
            scores = unsure.join(rated, "pattern").groupBy("value").agg(F.max(F.coalesce("known", "trust")).alias("score"))
        gained = unsure.join(scores, "value").groupBy("pattern").agg(F.sum("score").alias("gained"))
        rated = stored(sure.join(gained, "pattern", "left").select(
            "pattern", ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("n")).alias("trust")), "pattern-trust")
    return rated


def learned_patterns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(pattern, kind): confident patterns of a corpus, with the kind of identifier that follows each."""
    texts = docs.select(whole_text(text_col).alias("text"))
    return confident_patterns(texts, induced_patterns(texts))


def strict_matches(text: Column) -> Column:
    """Strict matches in a text column, as an array of (start, kind, end)."""
    @F.pandas_udf("array<struct<start:int,kind:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "kind", "end"), s)) for s in strict_spans(t)] for t in texts], dtype=object)

    return find(text)


def candidates(text: Column, patterns: DataFrame) -> Column:
    """What patterns may discover in a text column beside strict matches, as an array of (pattern, start, end)."""
    shared = patterns.sparkSession.sparkContext.broadcast(marked(patterns))

    @F.pandas_udf("array<struct<pattern:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"pattern": pattern, "start": start, "end": end}
                              for pattern, start, end, seed in following(t, shared.value)
                              if not seed and identifier_like(t[start:end])] for t in texts], dtype=object)

    return find(text)


def discovered(found: DataFrame, patterns: DataFrame) -> DataFrame:
    """(row, more) for rows of (row, candidates) where a pattern confirms some: their (start, kind, end)."""
    single = found.select("row", F.inline("candidates")).join(patterns, "pattern")
    return stored(single.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")), "discovered")


def mask_documents(docs: DataFrame, patterns: DataFrame, row_col: str, text_col: str = "text") -> DataFrame:
    """All rows, with each identifier in their text replaced by its kind in brackets."""
    def one(text: str, flat) -> str:
        more = [] if flat is None else [int(n) for n in flat]
        return masked(text, sorted(strict_spans(text) + list(zip(more[::3], more[1::3], more[2::3]))))

    @F.pandas_udf("string")
    def mask(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            yield pd.Series([None if t is None else one(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = docs.select(F.col(row_col).alias("row"), candidates(whole_text(text_col), patterns).alias("candidates"))
    more = discovered(found, patterns).withColumnRenamed("row", row_col)
    flat = F.flatten(F.transform("more", lambda s: F.array(s["start"], s["kind"], s["end"])))
    return docs.join(more, row_col, "left").withColumn(text_col, mask(text_col, flat)).select(docs.columns)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Overlapping identifiers are replaced together, under the name of the first."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by format, and all spans as kind:start:end.

    A null or empty text has none. Repeated rows are reported each.
    """
    docs = read(spark, folder, "documents")
    patterns = learned_patterns(docs)
    # Stored, since a second reading could number the rows differently.
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), strict_matches(whole_text()).alias("strict"),
                              candidates(whole_text(), patterns).alias("candidates")), "identifiers")
    found = rows.join(discovered(rows, patterns), "row", "left").select(
        "doc_id", "strict", F.array_sort(F.concat("strict", F.coalesce("more", F.slice("strict", 1, 0)))).alias("spans"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("strict")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
