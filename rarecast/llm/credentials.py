"""Secret scan with corpus-wide ownership of each credential.

Patterns find credential candidates. A hash of each candidate is counted over distinct repositories
and owners: one that many of them hold is a copied example, one that few hold looks live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.components import saved
from rarecast.llm.corpus import read, whole_text

# Kind, pattern, group that holds the credential, and its least length. The length of an assigned
# value is checked after the match, so a short value ends the search at its place.
BASE = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]

# Credentials that services issue with a fixed prefix, up to their last character. They count only
# where their owners are few.
ISSUED = ("issued", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{24,}"
                    r"|AIza[A-Za-z0-9_-]{35,}|eyJ[A-Za-z0-9_-]{16,}\.eyJ[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,})", 0, 1)

# Beyond either number a credential counts as copied, even where a single owner copied it.
MAX_OWNERS = 2
MAX_REPOSITORIES = 10


# Positions are summed block by block, so that a very long text with many matches takes little more than linear time.
BLOCK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once, however often and however deep ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """For each number of an array, the sum of all up to and with it."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda s, x: s + x)

    def sums(numbers: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int"))
        blocks = F.transform(starts, lambda b: total(F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK))))
        before = bound(blocks, lambda blocks: F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b))))
        return bound(before, lambda before: F.transform(numbers, lambda _, i: F.get(before, F.floor(i / BLOCK).cast(
            "int")) + total(F.slice(numbers, i - i % BLOCK + 1, i % BLOCK + 1))))

    return bound(numbers, sums)


SPANS = "array<struct<start: int, rank: int, end: int, hash: bigint, size: int>>"


def spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches as (start, rank, end, hash), counted in code points.

    The parts between matches and the matches alternate, so their lengths add up to positions.
    """
    regex = F.lit(pattern)
    matches = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    values = F.regexp_extract_all(text, regex, F.lit(group))
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.length(gap) + F.coalesce(match, F.lit(0)))
    found = bound(F.struct(running_sums(steps).alias("ends"), matches.alias("lengths")), lambda at: F.transform(
        values, lambda value, i: F.struct(
            (F.get(at["ends"], i) - F.get(at["lengths"], i)).alias("start"), F.lit(rank).alias("rank"),
            F.get(at["ends"], i).alias("end"), F.xxhash64(value).alias("hash"), F.length(value).alias("size"))))
    kept = F.filter(found, lambda s: s["size"] >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(SPANS))


def joined(found: Column, kinds: list[str]) -> Column:
    """kind:start:end of spans in order, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def credential_spans(docs: DataFrame, id_col: str, text_col: str, owner: Column, repository: Column,
                     max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """(id, base, live, shared) for every row: spans of the base patterns and of live credentials.

    ``base`` has every match of the base patterns. ``live`` has the candidates of any pattern whose
    value at most ``max_owners`` owners hold in at most ``max_repositories`` repositories, ``shared`` the
    others. A null owner or repository counts as one of its own. Repeated rows are reported each.
    """
    patterns = [*BASE, ISSUED]
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"),
                       F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(repository.cast("string"), F.lit("")).alias("repository"))
    found = saved(rows.select("id", "owner", "repository", F.monotonically_increasing_id().alias("row"), F.concat(
        *[spans(text, rank, *pattern[1:]) for rank, pattern in enumerate(patterns)]).alias("spans")))
    single = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    owners = (single.select(F.col("span.hash").alias("hash"), "owner", "repository").distinct()
              .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    few = owners.where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    span, is_live = F.col("span"), few.hash.isNotNull()
    judged = (single.join(few, F.col("span.hash") == few.hash, "left").groupBy("row").agg(
        F.collect_list(F.when(is_live, span)).alias("live"), F.collect_list(F.when(~is_live, span)).alias("shared")))
    none = F.slice("spans", 1, 0)
    return found.join(judged, "row", "left").select(
        "id", F.filter("spans", lambda s: s["rank"] < len(BASE)).alias("base"),
        F.coalesce("live", none).alias("live"), F.coalesce("shared", none).alias("shared"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document; its source is the owner and the document the repository."""
    kinds = [kind for kind, *_ in (*BASE, ISSUED)]
    found = credential_spans(read(spark, folder, "documents"), "doc_id", "text", F.col("source"), F.col("doc_id"))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}")
              for k, (kind, *_) in enumerate(BASE)]
    issued = F.filter("live", lambda s: s["rank"] == len(BASE))
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(joined(F.col("base"), kinds), 256).alias("base_sha256"),
        joined(F.concat("base", issued), kinds).alias("spans"),
        F.size("live").alias("n_live"), F.size("shared").alias("n_shared"))
