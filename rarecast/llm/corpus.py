"""Reading the corpus tables, and two bounded helpers of the text operators: memos and marks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def marks(data: DataFrame, column: str, bits: int) -> bytes:
    """A table of 2^``bits`` bytes with a 1 at the place of each value of a binary column.

    The place is the first ``bits`` bits of the CRC-32. The table's size does not depend on the rows, so
    it can be broadcast. It never misses a value, but may show one that is not there.
    """
    code = F.shiftright(F.crc32(column), 32 - bits)
    cells = data.select(code.alias("code")).groupBy(F.shiftright("code", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(code & 63))")).alias("marked"))
    table = np.zeros(2 ** (bits - 6), "<i8")
    for cell, marked in cells.collect():
        table[cell] = marked
    return np.unpackbits(table.view(np.uint8), bitorder="little").tobytes()


class Memo(dict):
    """Results of a function by argument, kept for the life of a worker process.

    Beyond ``limit`` entries the memo starts again from ``known``, so its memory stays bounded.
    Results of arguments longer than ``longest`` are not kept.
    """

    def __init__(self, function: Callable, limit: int = 300_000, known: dict | None = None,
                 longest: int | None = None):
        super().__init__(known or {})
        self.function, self.limit, self.known, self.longest = function, limit, known or {}, longest

    def __missing__(self, key):
        if self.longest and len(key) > self.longest:
            return self.function(key)
        if len(self) >= self.limit + len(self.known):
            self.clear()
            self.update(self.known)
        value = self[key] = self.function(key)
        return value
