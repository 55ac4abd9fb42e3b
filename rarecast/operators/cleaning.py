"""Cleaning: code fixes, imputation from whole-table statistics and rare-value buckets.

``Cleaner`` is a Spark ML estimator. Fitting takes two small aggregation jobs
(medians and mode in one, the top values in the other) and brings back only a
handful of values; the fitted ``CleanerModel`` is a pure projection, so it can
be saved with the model and applied to new rows without recomputing statistics.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.parse import (
    hour_of, month_of, parse_date, strict, strict_int, to_number, year_of,
)
from rarecast.operators.profile import top_values
from rarecast.plans import recipe as R


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows whose ``col`` equals ``value``; missing values stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def null_sentinels(col, codes) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(codes)), c)


def known_speed(col="speed_zone") -> Column:
    """The speed limit as a number; the codes for an unknown one become null."""
    return null_sentinels(to_number(col), [float(code) for code in R.SPEED_SENTINELS])


def checked_weekday(df: DataFrame, strict_parse: bool) -> DataFrame:
    """Drop rows with the invalid weekday code, after checking the severity of all rows."""
    if not strict_parse:
        return exclude_value(df, "day_of_week", R.DAY_INVALID)
    valid_day = ~F.col("day_of_week").eqNullSafe(F.lit(R.DAY_INVALID))
    return df.where(F.when(strict_int("severity", "severity").isNotNull(), valid_day))


def replace_code(col, code, value) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(code), F.lit(value)).otherwise(c)


def bucket_rare(col, keep: list, other: str = R.OTHER) -> Column:
    """Keep listed values; every other value, missing included, becomes ``other``."""
    c = F.col(col) if isinstance(col, str) else col
    if not keep:
        return F.lit(other)
    return F.when(c.isin(list(keep)), c.cast("string")).otherwise(F.lit(other))


def binary_label(col, positive: int = 1) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == positive, 1).otherwise(0).cast("int")


def readings(df: DataFrame, strict_parse: bool = True) -> DataFrame:
    """Typed readings of the wide table before any statistic.

    Codes become numbers (non-numeric text gives null), date and time give
    year, month and hour, speed sentinels become null and missing location
    categories become ``UNKNOWN``. ``_severity_code`` holds the severity as an
    integer; in strict mode a missing or non-integer severity, or a date or
    time that does not parse, fails the query.
    """
    numeric_codes = ["accident_type", "day_of_week", "no_of_vehicles", "police_attended",
                     "road_geometry", "light_condition", "total_vehicles",
                     "max_vehicle_damage", "total_persons"]
    date, time = F.col("accident_date"), F.col("accident_time")
    if strict_parse:
        sev = strict_int("severity", "severity")
        pdate = F.when(date.isNull(), F.lit(None).cast("date")).otherwise(
            strict(parse_date(date), date, "accident_date"))
        year, month = F.year(pdate), F.month(pdate)
        hour = F.when(time.isNull(), F.lit(None).cast("int")).otherwise(
            strict(hour_of(time), time, "accident_time"))
    else:
        sev = F.when(F.col("severity").rlike(r"^\s*[+-]?[0-9]+\s*$"),
                     F.col("severity").try_cast("int"))
        year, month, hour = year_of(date), month_of(date), hour_of(time)
    cols = [F.col(R.KEY)]
    cols += [to_number(c).alias(c) for c in numeric_codes]
    cols += [known_speed().alias("speed_zone"),
             year.cast("double").alias("year"), month.cast("double").alias("month"),
             hour.cast("double").alias("hour"),
             F.col("dca_code"),
             F.coalesce(F.col("node_type"), F.lit(R.UNKNOWN)).alias("node_type"),
             F.coalesce(F.col("deg_urban_name"), F.lit(R.UNKNOWN)).alias("deg_urban_name"),
             F.coalesce(F.col("road_type"), F.lit(R.UNKNOWN)).alias("road_type"),
             sev.alias("_severity_code")]
    return df.select(*cols)


class _CleanerParams(Params):
    speedMedian = Param(Params._dummy(), "speedMedian", "median of known speed zones",
                        TypeConverters.toFloat)
    damageMedian = Param(Params._dummy(), "damageMedian", "median of numeric damage codes",
                         TypeConverters.toFloat)
    policeMode = Param(Params._dummy(), "policeMode", "most frequent police code",
                       TypeConverters.toFloat)
    topRoadTypes = Param(Params._dummy(), "topRoadTypes", "road types kept",
                         TypeConverters.toListString)
    topDcaCodes = Param(Params._dummy(), "topDcaCodes", "classification codes kept",
                        TypeConverters.toListString)
    dropInvalidDay = Param(Params._dummy(), "dropInvalidDay", "remove the invalid weekday code",
                           TypeConverters.toBoolean)
    strictParse = Param(Params._dummy(), "strictParse", "fail on unparsable severity, date, time",
                        TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(dropInvalidDay=True, strictParse=True, speedMedian=None,
                         damageMedian=None, policeMode=None, topRoadTypes=[], topDcaCodes=[])


class CleanerModel(Model, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted cleaning statistics as one projection."""

    @keyword_only
    def __init__(self, speedMedian=None, damageMedian=None, policeMode=None, topRoadTypes=None,
                 topDcaCodes=None, dropInvalidDay=True, strictParse=True):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def scoring(self) -> "CleanerModel":
        """A copy for scoring new rows: keeps every row and never fails on bad text."""
        return self.copy({self.dropInvalidDay: False, self.strictParse: False})

    def _transform(self, df: DataFrame) -> DataFrame:
        strict_parse = self.getOrDefault(self.strictParse)
        if self.getOrDefault(self.dropInvalidDay):
            df = checked_weekday(df, strict_parse)
        r = readings(df, strict_parse)
        speed_m = self.getOrDefault(self.speedMedian)
        damage_m = self.getOrDefault(self.damageMedian)
        police_m = self.getOrDefault(self.policeMode)
        police = F.col("police_attended")
        if police_m is not None:
            police = replace_code(police, float(R.POLICE_UNKNOWN), float(police_m))
        out = {
            "speed_zone": F.coalesce(F.col("speed_zone"), F.lit(speed_m).cast("double")),
            "max_vehicle_damage": F.coalesce(F.col("max_vehicle_damage"),
                                             F.lit(damage_m).cast("double")),
            "police_attended": police,
            "road_type": bucket_rare("road_type", self.getOrDefault(self.topRoadTypes)),
            "dca_code": bucket_rare("dca_code", self.getOrDefault(self.topDcaCodes)),
        }
        label = binary_label("_severity_code").alias(R.LABEL)
        if not strict_parse:
            label = F.when(F.col("_severity_code").isin([int(code) for code in R.SEVERITY_CODES]),
                           binary_label("_severity_code")).alias(R.LABEL)
        cols = [F.col(R.KEY)]
        cols += [out.get(c, F.col(c)).cast("double").alias(c) for c in R.NUMERIC_FEATURES]
        cols += [out.get(c, F.col(c)).alias(c) for c in R.CATEGORICAL_FEATURES]
        cols += [label]
        return r.select(*cols)


class Cleaner(Estimator, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the cleaning statistics on all rows that survive the weekday filter."""

    @keyword_only
    def __init__(self, dropInvalidDay=True, strictParse=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> CleanerModel:
        if self.getOrDefault(self.dropInvalidDay):
            df = checked_weekday(df, self.getOrDefault(self.strictParse))
        r = readings(df, strict_parse=self.getOrDefault(self.strictParse))
        stats = r.agg(F.median("speed_zone").alias("s"), F.median("max_vehicle_damage").alias("d"),
                      F.mode("police_attended", True).alias("p"),
                      # Forces the strict checks over every row during the fit.
                      F.count("_severity_code").alias("_n")).first()
        tops = top_values(r, ["road_type", "dca_code"], max(R.TOP_ROAD_TYPES, R.TOP_DCA_CODES))
        rows = tops.select("column_name", "value", "rank").collect()
        road = [v for c, v, k in sorted(rows, key=lambda x: x[2])
                if c == "road_type" and k <= R.TOP_ROAD_TYPES]
        dca = [v for c, v, k in sorted(rows, key=lambda x: x[2])
               if c == "dca_code" and k <= R.TOP_DCA_CODES]
        return CleanerModel(speedMedian=stats["s"], damageMedian=stats["d"], policeMode=stats["p"],
                            topRoadTypes=road, topDcaCodes=dca,
                            dropInvalidDay=self.getOrDefault(self.dropInvalidDay),
                            strictParse=self.getOrDefault(self.strictParse))
