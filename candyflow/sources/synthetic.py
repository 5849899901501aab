"""Repeatable synthetic crush events and home-city assignment.

Every drawn field is a function of ``(seed, field, row key)`` through ``xxhash64``, so the
same seed gives the same rows under any partitioning, on reruns and after lost tasks. Players
and cities are drawn by index from a dense numbering of their table, which is built from
per-partition counts and offsets without collecting the table or sorting it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candyflow.operators import lookup
from candyflow.schema import COLORS, DECOS, MICROS_PER_MINUTE, MINUTES_PER_DAY
from candyflow.session import checkpoint_root

_UNIT = 1 << 30


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A non-negative 62-bit hash of ``(seed, field, keys)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), *keys), F.lit(1 << 62))


def uniform_index(seed: int, field: str, n: Column | int, *keys: Column) -> Column:
    """A draw uniform over ``0 .. n - 1``."""
    return F.pmod(draw(seed, field, *keys), n if isinstance(n, Column) else F.lit(n))


def unit_draw(seed: int, field: str, *keys: Column) -> Column:
    """A draw uniform over ``[0, 1)`` on a grid of 2^-30."""
    return F.pmod(draw(seed, field, *keys), F.lit(_UNIT)) / F.lit(float(_UNIT))


def color_draw(seed: int, *keys: Column) -> Column:
    """One of the six colours, uniformly."""
    return F.element_at(F.array(*[F.lit(c) for c in COLORS]), (uniform_index(seed, "color", 6, *keys) + 1).cast("int"))


def deco_draw(seed: int, *keys: Column) -> Column:
    """PLAIN with probability 0.7, else one of the four decorations uniformly, so PLAIN
    comes out 0.775 and each other decoration 0.075."""
    any_deco = F.element_at(F.array(*[F.lit(d) for d in DECOS]), (uniform_index(seed, "deco_pick", 4, *keys) + 1).cast("int"))
    return F.when(unit_draw(seed, "deco_plain", *keys) < F.lit(0.7), F.lit("PLAIN")).otherwise(any_deco)


def minute_draw(seed: int, *keys: Column) -> Column:
    """A whole minute of the day, uniformly, as microseconds since midnight."""
    return uniform_index(seed, "minute", MINUTES_PER_DAY, *keys) * F.lit(MICROS_PER_MINUTE)


def dense_index(df: DataFrame, order_by: str, name: str = "idx") -> DataFrame:
    """``df`` with ``name`` numbering its rows densely from 0 in the order of ``order_by``.

    The rows are range-partitioned on ``order_by``, numbered within each partition, and each
    partition's offset is the running total of the counts of the partitions before it (a
    table with one row per partition). The number is the row's rank in the global order, so
    it does not depend on how many partitions the ranges were cut into.
    """
    checkpoint_root(df.sparkSession)
    # Stored, so that numbering and counting see the same rows in each partition.
    parted = df.repartitionByRange(order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_by)) - 1
    return (
        parted.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))
    )


def indexed_values(values: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct non-null values of ``column`` with a dense index ``idx``, and their number."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    indexed = dense_index(distinct, column).cache()
    return indexed, indexed.count()


def with_drawn_value(
    df: DataFrame, pool: DataFrame, pool_size: int, column: str, seed: int, field: str, *keys: Column
) -> DataFrame:
    """Adds ``column`` drawn uniformly from the indexed ``pool`` (columns ``column``, ``idx``)."""
    if pool_size == 0:
        raise ValueError(f"no values to draw {column} from")
    drawn = df.withColumn("_idx", uniform_index(seed, field, pool_size, *keys))
    side = lookup.sized(pool.select(F.col("idx").alias("_idx"), column))
    return drawn.join(side, "_idx").drop("_idx")


def generate_crushes(
    spark: SparkSession, homes: DataFrame, n: int = 12_000_000, partitions: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """``n`` synthetic events: ``row_id, color, deco, user, time_us``.

    Colour, minute and player are uniform; decoration is 0.775 PLAIN and 0.075 each other.
    """
    users, n_users = indexed_values(homes, "user")
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    rid = F.col("id")
    base = ids.select(
        rid.alias("row_id"), color_draw(seed, rid).alias("color"), deco_draw(seed, rid).alias("deco"),
        minute_draw(seed, rid).alias("time_us"),
    )
    out = with_drawn_value(base, users, n_users, "user", seed, "user", F.col("row_id"))
    return out.select("row_id", "color", "deco", "user", "time_us")


def assign_home_cities(
    events: DataFrame, cities: DataFrame, seed: int = 42, city_col: str = "city"
) -> DataFrame:
    """Each distinct non-null player of ``events`` with a city drawn uniformly from the
    distinct non-null values of ``cities[city_col]``; the draw depends on ``(seed, user)``."""
    pool, n_cities = indexed_values(cities, city_col)
    players = events.select("user").where(F.col("user").isNotNull()).distinct()
    pool = pool.withColumnRenamed(city_col, "city")
    return with_drawn_value(players, pool, n_cities, "city", seed, "city", F.col("user"))
