"""Mixes documents so that each source contributes a target number of words.

A source whose target is ``r`` times its size takes every document ``floor(r)`` times, and some
once more: each document starts with the fractional copy probability ``r - floor(r)``.
Pivotal rounding makes these whole. It pairs two documents and moves words from one's expected
share to the other's, in a random direction weighted so that no document's expectation
changes, until one of the two is taken or left out for certain; the other goes on to the next
pair. Small groups of documents of similar size do this side by side, and what remains of each
goes to the next level of a reduction tree, so no task ever holds a whole source. A source
thus misses its target by no more than part of one document.

Everything is a column expression, and all random choices derive from document ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candyflow.llm.texts import free_name, let, saved, table

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (3, 1, 2)
FACTOR, MOST_COPIES = 1.5, 2.0
GROUP = 32
UNIT = "struct<id: bigint, words: double, share: double>"


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, factor: float = FACTOR,
                   most: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: shares of ``factor`` times all words by weight.

    Weights repeat over the sources in code point order, null last. No target exceeds ``most``
    times its source; what that leaves is shared again by weight among the others. The windows
    run over one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))))
    sources = sources.withColumn("_weight", weight.cast("double")).withColumn("_cap", F.col("source_size") * most)
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * factor - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("_level", left / F.sum("_weight").over(after))
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least("_cap", F.col("_weight") * F.col("_level")).alias("target"))
    )


def _unit(of: Column, share: Column) -> Column:
    return F.struct(of["id"].alias("id"), of["words"].alias("words"), share.cast("double").alias("share"))


def _pair(one: Column, other: Column) -> Column:
    """``struct<whole, part>``: the pair after words have moved until ``whole`` has a share of 0 or 1."""
    def moved(m: Column) -> Column:
        gains = m["luck"] * (m["up"] + m["down"]) < m["down"]  # whether ``one`` gains
        words = F.when(gains, m["up"]).otherwise(-m["down"])
        one_share = one["share"] + words / one["words"]
        other_share = other["share"] - words / other["words"]
        one_whole = F.when(gains, m["up"] == m["room"]).otherwise(m["down"] == m["own"])
        return F.when(one_whole, F.struct(
            _unit(one, F.when(gains, 1).otherwise(0)).alias("whole"), _unit(other, other_share).alias("part"))
        ).otherwise(F.struct(
            _unit(other, F.when(gains, 0).otherwise(1)).alias("whole"), _unit(one, one_share).alias("part")))

    room, own = (1 - one["share"]) * one["words"], one["share"] * one["words"]
    luck = F.pmod(F.xxhash64(one["id"], other["id"]), F.lit(1 << 30)) / float(1 << 30)
    return let(F.struct(
        room.alias("room"), own.alias("own"), luck.alias("luck"),
        F.least(room, other["share"] * other["words"]).alias("up"),
        F.least(own, (1 - other["share"]) * other["words"]).alias("down")), moved)


def _settled(unit: Column) -> Column:
    return (unit["share"] < 1e-9) | (unit["share"] > 1 - 1e-9)


def _round_group(units: Column) -> Column:
    """``struct<done, part>``: all units but one with whole shares, and the one that may be left."""
    def step(state: Column, unit: Column) -> Column:
        pair = F.when(
            _settled(state["part"]), F.struct(state["part"].alias("whole"), unit.alias("part"))
        ).otherwise(_pair(state["part"], unit))
        return let(pair, lambda p: F.struct(
            F.concat(state["done"], F.array(p["whole"])).alias("done"), p["part"].alias("part")))

    first = F.struct(F.array().cast(f"array<{UNIT}>").alias("done"), F.get(units, F.lit(0)).alias("part"))
    return F.aggregate(F.slice(units, F.lit(2), F.greatest(F.size(units) - 1, F.lit(0))), first, step)


def _round_last(units: Column) -> Column:
    """Rounds what is left of a source, the largest first, each making up for the error so far."""
    def step(state: Column, unit: Column) -> Column:
        wanted = unit["share"] * unit["words"] + state["error"]
        taken = F.when(wanted * 2 >= unit["words"], 1.0).otherwise(0.0)
        return F.struct(
            F.concat(state["done"], F.array(_unit(unit, taken))).alias("done"),
            (wanted - taken * unit["words"]).alias("error"))

    first = F.struct(F.array().cast(f"array<{UNIT}>").alias("done"), F.lit(0.0).alias("error"))
    return F.aggregate(units, first, step)["done"]


def _rounded(units: DataFrame) -> DataFrame:
    """``(id, extra)`` with 0 or 1 for every row of ``(source, id, words, share)``, by the reduction tree."""
    layer = units.select(
        "source", F.floor(F.log2("words")).alias("scale"), F.struct("id", "words", "share").alias("unit"))
    sizes = layer.groupBy(F.col("source").alias("_source"), F.col("scale").alias("_scale")).agg(
        F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("scale") == F.col("_scale"))
    layer = layer.join(sizes, same).select(
        "source", "scale", "unit", F.pmod(F.xxhash64("unit.id"), F.col("groups")).alias("group"))
    done, most = [], sizes.agg(F.max("groups")).first()[0] or 0
    while most > 0:
        rounded = saved(
            layer.groupBy("source", "scale", "group").agg(F.array_sort(F.collect_list("unit")).alias("units"))
            .select("source", "scale", "group", _round_group(F.col("units")).alias("r")))
        done.append(rounded.select(F.explode("r.done").alias("unit")))
        layer = rounded.select(
            "source", "scale", F.floor(F.col("group") / GROUP).alias("group"), F.col("r.part").alias("unit"))
        most = 0 if most == 1 else -(-most // GROUP)
    by_size = F.expr("array_sort(units, (a, b) -> case when a.words > b.words then -1 when a.words < b.words then 1 "
                     "when a.id < b.id then -1 when a.id > b.id then 1 else 0 end)")
    last = layer.groupBy("source").agg(F.collect_list("unit").alias("units")).select(
        F.explode(_round_last(by_size)).alias("unit"))
    for part in done:
        last = last.union(part)
    return last.select("unit.id", F.round("unit.share").cast("bigint").alias("extra"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(doc_id, source, text_hash, size, target, copies)``: how often the mix takes each document.

    Sizes are numbers of words; documents without any (null, empty, blank) are never taken.
    Rows that agree in id, source and text are decided together and give one row, with
    ``copies`` for each of them. ``text_hash`` tells apart rows that share an id. Missing ids
    and sources are values of their own.
    """
    sizes = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.xxhash64(text_col).alias("text_hash"), _words(F.col(text_col)).alias("size"))
    rows = saved(sizes.groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = source_targets(rows.select("source", (F.col("size") * F.col("rows")).alias("size")))
    planned = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.xxhash64("doc_id", "source", "text_hash").alias("id"), "doc_id", "source", "text_hash", "size", "target",
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.col("size") * F.col("rows")).cast("double").alias("words"))
    planned = saved(planned)
    share = F.col("rate") - F.floor("rate")
    extra = _rounded(planned.where((share > 0) & (F.col("size") > 0)).select("source", "id", "words", share.alias("share")))
    return planned.join(extra, "id", "left").select(
        "doc_id", "source", "text_hash", "size", "target",
        (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("bigint").alias("copies"))


def with_copies(docs: DataFrame, out: str = "copies") -> DataFrame:
    """``docs`` with ``out``, how often the mix takes each row; a column of that name is replaced."""
    docs = docs.drop(out)
    doc_id, source, text_hash, own_hash = (free_name(docs, n) for n in ("_id", "_source", "_hash", "_own_hash"))
    mixed = mix_sources(docs).select(
        F.col("doc_id").alias(doc_id), F.col("source").alias(source), F.col("text_hash").alias(text_hash),
        F.col("copies").alias(out))
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & F.col("source").eqNullSafe(F.col(source)) & (
        F.col(own_hash) == F.col(text_hash))
    return docs.withColumn(own_hash, F.xxhash64("text")).join(mixed, same).select(*docs.columns, out)


def take_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes each: some not at all, some more than once."""
    taken, copy = free_name(docs, "_copies"), free_name(docs, "_copy")
    copies = F.array_repeat(F.lit(0), F.col(taken).cast("int"))
    return with_copies(docs, out=taken).withColumn(copy, F.explode(copies)).select(docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    mixed = mix_sources(table(spark, folder, "documents"))
    totals = mixed.groupBy(F.col("source").alias("_source")).agg(F.sum("size").alias("source_size"))
    return mixed.join(totals, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
