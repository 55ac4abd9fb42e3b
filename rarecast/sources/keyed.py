"""Crash tables stored by accident number, so that joins and rollups by it move no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rarecast.session import fresh_folder
from rarecast.sources.tables import Tables

KEY = "accident_no"
BY_ACCIDENT = ["accidents", "accident_node", "vehicle_info", "person_info"]


class KeyedTables(Tables):
    """The tables of a folder, with those that name an accident bucketed and sorted by its number.

    They are written once, under the shared root, and then serve any number of jobs. All use the same
    number of buckets: a multiple of the cluster's cores that keeps a bucket within an executor's memory.
    """

    def __init__(self, tables: Tables, buckets: int):
        super().__init__(tables.spark, tables.folder, tables.fmt)
        self.names = {}
        for name in BY_ACCIDENT:
            table = f"{name}_by_accident_{uuid.uuid4().hex[:12]}"
            # One task for each bucket, so a bucket is one file.
            (tables[name].repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY)
             .option("path", fresh_folder(tables.spark, table)).saveAsTable(table))
            self.names[name] = table

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self.names[name]) if name in self.names else super().__getitem__(name)

    def __getattr__(self, name: str) -> DataFrame:
        names = self.__dict__.get("names", {})
        return self.spark.table(names[name]) if name in names else super().__getattr__(name)

    def spread(self, name: str, *keys: str) -> DataFrame:
        """The rows as stored: a bucket is small enough to group in memory."""
        return self[name] if name in self.names else super().spread(name, *keys)
