"""Assembly: reduce a versioned fact table and its related tables to one row per key.

Every related table is first reduced to one row per fact key and only then
joined, so no join multiplies rows. The reductions are two-level aggregates:
the first level groups by (key, child id), which spreads a key that owns many
child rows over many tasks; the second level groups by key with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.ordering import asc_nulls_last
from rarecast.operators.skew import hot_keys, join_splitting_hot_keys


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep the current version of each key: the row with the greatest ``version``.

    Rows that tie on the greatest version are ordered by their remaining
    columns in table order, ascending with nulls last, and the smallest wins,
    so the result never depends on partitioning. Exact repeats collapse.
    Output has the input's columns in the input's order.
    """
    # The sort keys hold every column, so nothing else goes through the shuffle.
    others = [c for c in df.columns if c not in (key, version)]
    order = [(-F.unix_micros(F.col(version))).alias("_age")]
    for i, c in enumerate(others):
        missing, value = asc_nulls_last(c)
        order += [missing.alias(f"_missing{i}"), value.alias(c)]
    picked = df.groupBy(key).agg(F.min(F.struct(*order)).alias("_v"))
    return picked.select(key, F.timestamp_micros(-F.col("_v._age")).cast(df.schema[version].dataType).alias(version),
                         *[F.col(f"_v.{c}") for c in others]).select(*df.columns)


def child_summary(child: DataFrame, key: str, id_col: str, count_name: str,
                  max_col: str | None = None, max_name: str | None = None) -> DataFrame:
    """Per key: distinct non-null ``id_col`` values and the greatest ``max_col``.

    The greatest value is taken on the stored type, so text codes compare as
    text. Repeated child rows change nothing.
    """
    first = [F.max(max_col).alias("_m")] if max_col else [F.lit(None).alias("_m")]
    per_id = child.groupBy(key, id_col).agg(*first)
    aggs = [F.count(id_col).alias(count_name)]
    if max_col:
        aggs.append(F.max("_m").alias(max_name or f"max_{max_col}"))
    return per_id.groupBy(key).agg(*aggs)


def first_link(links: DataFrame, key: str, target: str, attr: str,
               count_name: str = "n_links") -> DataFrame:
    """Per key, the link with the smallest ``target`` (ties: ``attr`` ascending,
    nulls last), and the number of distinct targets linked."""
    per_target = links.groupBy(key, target).agg(
        F.min(F.struct(F.col(attr).isNull().alias("_n"), F.col(attr).alias(attr))).alias("_a"))
    picked = per_target.groupBy(key).agg(
        F.count(target).alias(count_name),
        F.min(F.struct(F.col(target).alias(target), F.col("_a").alias("_a"))).alias("_l"))
    return picked.select(key, F.col(f"_l.{target}").alias(target),
                         F.col(f"_l._a.{attr}").alias(attr), count_name)


def attach_location(facts_keys: DataFrame, links: DataFrame, nodes: DataFrame, key: str,
                    node_key: str, link_attr: str, node_attrs: list[str]) -> DataFrame:
    """One location per fact key: the chosen link plus the node's attributes.

    ``facts_keys`` holds one row per key. Keys without a link get nulls and a
    link count of 0; a link to an unknown node keeps the link's own columns.
    """
    loc = first_link(links, key, node_key, link_attr)
    # Node ids are unique in the node table, so the broadcast part is bounded.
    loc = join_splitting_hot_keys(loc, nodes.select(node_key, *node_attrs), node_key, "left",
                                  hot=hot_keys(links, node_key))
    out = facts_keys.join(loc, key, "left")
    return out.withColumn("n_links", F.coalesce(F.col("n_links"), F.lit(0)))


def decode(df: DataFrame, lookup: DataFrame, code: str) -> DataFrame:
    """Add the description columns of a code lookup; unmatched codes give null."""
    return df.join(lookup, code, "left")


def related_summaries(links: DataFrame, nodes: DataFrame, vehicles: DataFrame, persons: DataFrame,
                      key: str = "accident_no") -> list[DataFrame]:
    """The location, the vehicle rollup and the person rollup, each with one row per key."""
    location = first_link(links, key, "node_id", "road_type").drop("n_links")
    # A default location can hold a large share of the links: join it by
    # broadcast. Node ids are unique in the node table, so that part is bounded.
    location = join_splitting_hot_keys(
        location, nodes.select("node_id", "node_type", "deg_urban_name", "lga_name"), "node_id",
        "left", hot=hot_keys(links, "node_id"))
    return [location,
            child_summary(vehicles, key, "vehicle_id", "total_vehicles", "level_of_damage", "max_vehicle_damage"),
            child_summary(persons, key, "person_id", "total_persons")]


def with_summaries(facts: DataFrame, summaries: list[DataFrame], key: str = "accident_no") -> DataFrame:
    """Facts, one row per key, with the columns of their ``related_summaries``."""
    wide = facts
    for summary in summaries:
        wide = wide.join(summary, key, "left")
    return wide.select(
        *facts.columns,
        "node_type", "deg_urban_name", "lga_name", "road_type",
        F.coalesce(F.col("total_vehicles"), F.lit(0)).cast("bigint").alias("total_vehicles"),
        "max_vehicle_damage",
        F.coalesce(F.col("total_persons"), F.lit(0)).cast("bigint").alias("total_persons"),
    )


def assemble_wide(facts: DataFrame, links: DataFrame, nodes: DataFrame,
                  vehicles: DataFrame, persons: DataFrame, key: str = "accident_no") -> DataFrame:
    """The wide crash table: current facts, location, vehicle and person rollups.

    ``facts`` already holds one row per key. Link, vehicle and person rows whose
    key has no fact are dropped by the left joins from the facts side.
    """
    return with_summaries(facts.drop("load_ts"), related_summaries(links, nodes, vehicles, persons, key), key)


WIDE_COLUMNS = [
    "accident_no", "accident_type", "day_of_week", "dca_code", "no_of_vehicles",
    "police_attended", "road_geometry", "light_condition", "speed_zone", "severity",
    "accident_date", "accident_time", "node_type", "deg_urban_name", "lga_name",
    "road_type", "total_vehicles", "max_vehicle_damage", "total_persons",
]
