"""Turns raw documents into a training mix.

Toxic documents go, lines that many documents repeat are cut, one document of each group of near
copies stays, documents that hold benchmark passages go, and what remains is mixed to target
shares of its sources. Each stage works on all documents that its predecessor kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candyflow.llm import decontamination, line_dedup, mixing, ngram_join, toxicity
from candyflow.llm.texts import free_name, table
from candyflow.session import work_folder

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC`` under a model of the labelled ones; null texts stay."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them share; null texts become empty."""
    out = free_name(docs, "_cut")
    cut = line_dedup.drop_repeated_lines(docs, out=out).withColumn("text", F.col(out)["text"])
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, one without an id only if no other has one.

    A row is known by its id and a hash of its text, so unrelated texts that share an id both
    stay. Rows that agree in both are one document.
    """
    row = free_name(docs, "_row")
    docs_by_row = docs.withColumn(row, F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash")))
    groups = ngram_join.similar_groups(docs_by_row, id_col=row)
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(row)).agg(F.count(F.lit(1)).alias("rows"))
    kept = docs_by_row.join(first.select(row), row, "left_semi")
    if not first.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates([row])
    return kept.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than one word in twenty belongs to a benchmark passage."""
    overlap = free_name(docs, "_overlap")
    found = decontamination.find_contamination(docs, table(spark, folder, "benchmark"), out=overlap)
    return found.where(~decontamination.is_contaminated(F.col(overlap))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it, so that each source has its target share."""
    return mixing.take_copies(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; each result is stored and read again."""
    docs, out = table(spark, folder, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
