"""Stateless stream transforms. All are column expressions or a stream-static join, so they
serve batch tables and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candyflow.functions import candy as C
from candyflow.sources import synthetic


def tick_records(ticks: DataFrame) -> DataFrame:
    """Each tick as ``idx``, ``ts`` and ``n_crushes = tick % 10``, the crushes it stands for."""
    return ticks.select(
        F.col("tick").alias("idx"), F.col("tick_ts").alias("ts"),
        (F.col("tick") % F.lit(10)).alias("n_crushes"),
    )


def expand_ticks(ticks: DataFrame, players: DataFrame, n_players: int, seed: int = 42) -> DataFrame:
    """Each tick ``t`` as ``t % 10`` synthetic crushes at the tick's time.

    ``players`` is a dense index of handles (``user``, ``idx``, from
    ``synthetic.indexed_values``). Every draw depends on ``(seed, field, tick, pos)`` only.
    ``array_repeat`` gives an empty array for ``t % 10 = 0``, so such ticks yield nothing.
    """
    burst = ticks.select(
        "tick", "tick_ts",
        F.posexplode(F.array_repeat(F.lit(0), (F.col("tick") % F.lit(10)).cast("int"))).alias("pos", "_z"),
    )
    keys = (F.col("tick"), F.col("pos"))
    drawn = burst.select(
        "tick", F.col("pos").cast("int").alias("pos"), F.col("tick_ts").alias("ts"),
        synthetic.color_draw(seed, *keys).alias("color"),
        synthetic.deco_draw(seed, *keys).alias("deco"),
        C.time_of_day_of("tick_ts").alias("time_us"),
    )
    out = synthetic.with_drawn_value(drawn, players, n_players, "user", seed, "user", *keys)
    return out.select("tick", "pos", "ts", "user", "color", "deco", "time_us")
