"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus tables, and returns the
documents for the next one. The last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm import exact_dedup, near_dedup, packing, personal_data, quality
from rarecast.llm.components import saved
from rarecast.llm.corpus import read, whole_text
from rarecast.session import stored


# Ids may repeat or be null, so the stages tell rows apart by a key of their own. Its column is known by
# this mark, not by its name, which depends on the names that the documents have.
KEY_MARK = {"tells rows apart": True}


def key_name(docs: DataFrame) -> str | None:
    return next((f.name for f in docs.schema if f.metadata == KEY_MARK), None)


def with_key(docs: DataFrame) -> DataFrame:
    """The documents with a new key, unique to each row, under a name that they do not have."""
    name, taken = "row_key", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, KEY_MARK)


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their key. Where there is none yet, it is stored with them."""
    return docs if key_name(docs) else stored(with_key(docs), "keyed")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, as they are, with a row key."""
    score = quality.scorer(spark, quality.fit(docs, read(spark, folder, "labels")))
    return with_key(docs.where(score(whole_text()) >= 0.5))


def one_of_each(docs: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """One document of each group of (id, group), where ``id`` is the row key.

    The one with the largest or smallest id stays, and one without an id only if all have none.
    """
    row = key_name(docs)
    ids = docs.select(F.col(row).alias("id"), "doc_id")
    members = saved(groups.select("id", "group").join(ids, "id"))
    order = F.struct(F.col("doc_id").isNull() != F.lit(largest), "doc_id", "id")
    best = members.groupBy("group").agg((F.max if largest else F.min)(order)["id"].alias("id"))
    dropped = stored(members.join(best, "id", "left_anti").select(F.col("id").alias(row)), "dropped")
    return docs.join(dropped, row, "left_anti").select(docs.columns)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = keyed(docs)
    found = exact_dedup.exact_duplicates(docs, key_name(docs)).where("group_size > 1")
    return one_of_each(docs, found.withColumn("group", F.col("keep_id")), largest=True)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs = keyed(docs)
    found = near_dedup.near_duplicates(docs, key_name(docs))
    return one_of_each(docs, found.withColumn("group", F.col("component_id")), largest=False)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each identifier replaced by its kind."""
    docs = keyed(docs)
    masked = personal_data.mask_documents(docs, personal_data.learned_patterns(docs), key_name(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(
        docs.columns).drop(key_name(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths, stored by length."""
    return packing.stored_by_length(packing.pack(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is stored and read again.

    The last stage stores its sequences itself.
    """
    docs = read(spark, folder, "documents")
    *before, (_, last) = STAGES
    for name, stage in before:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return last(spark, docs, folder)
