"""Standard spellings of city names, and the clean table of crushes built with them."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from candyflow.functions import candy as C
from candyflow.operators import lookup
from candyflow.schema import COLORS, DECOS

CLEAN_COLUMNS = ("event_id", "day", "ts", "time_us", "user", "city", "color", "deco")


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode normalisation form NFC, for which Spark has no function."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def standard_city_names(homes: DataFrame) -> DataFrame:
    """``(city, standard, players)`` for every spelling of a city in ``homes``.

    Spellings mean the same city if they agree in form NFC, in lower case and without spaces
    around them. The standard is the spelling with the most players, or the first in byte order
    of several such.
    """
    spellings = homes.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("players"))
    spellings = spellings.withColumn("_name", F.trim(F.lower(composed("city"))))
    standards = spellings.groupBy("_name").agg(F.min_by("city", F.struct(-F.col("players"), "city")).alias("standard"))
    return spellings.join(standards, "_name").select("city", "standard", "players")


def _tidy(name: Column) -> Column:
    return F.upper(F.trim(name))


def clean_crushes(events: DataFrame, homes: DataFrame) -> DataFrame:
    """One row per event id: ``CLEAN_COLUMNS`` and ``reason``, null unless the crush is unusable.

    The earliest delivery counts. Colours and decorations lose surrounding spaces and are in
    upper case. A handle that ``homes`` does not know loses surrounding spaces, too. Cities are
    in their standard spelling.
    """
    values = F.struct("ts", "time_us", "user", _tidy(F.col("candy.color")).alias("color"), _tidy(F.col("candy.deco")).alias("deco"))
    crushes = events.groupBy("event_id").agg(F.min_by(values, "batch_id").alias("v")).select("event_id", "v.*")
    names = standard_city_names(homes).select("city", "standard")
    known = homes.join(names, "city", "left").select(F.col("user").alias("_user"), F.struct(F.col("standard").alias("city")).alias("_home"))
    fits = lookup.fits_broadcast(homes)
    sent = crushes.join(lookup.sized(known, fits), crushes["user"] == F.col("_user"), "left").drop("_user")
    sent = sent.withColumnRenamed("_home", "_exact").withColumn(
        "user", F.when(F.col("_exact").isNull(), F.trim("user")).otherwise(F.col("user")))
    # Only handles that were not found as sent are looked up again.
    trimmed = lookup.sized(known.toDF("_handle", "_home"), fits)
    found = sent.join(trimmed, F.col("_exact").isNull() & (F.col("user") == F.col("_handle")), "left")
    reason = (
        F.when(F.col("user").isNull(), "no user")
        .when(~F.coalesce(F.col("color").isin(*COLORS), F.lit(False)), "unknown color")
        .when(~F.coalesce(F.col("deco").isin(*DECOS), F.lit(False)), "unknown deco"))
    return found.withColumn("city", F.coalesce("_exact", "_home")["city"]).withColumn("day", C.utc_day("ts")).select(
        *CLEAN_COLUMNS, reason.alias("reason"))
