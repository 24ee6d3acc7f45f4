"""Prepare a training corpus: from raw documents to subword pieces.

Each stage of `STAGES` takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read again for the next stage.  All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontaminate import drop_contaminated
from gridcast.llm.host_rules import keep_good_documents
from gridcast.llm.jaccard_join import keep_one_of_each
from gridcast.llm.line_templates import drop_repeated_lines
from gridcast.llm.merge_dropout import encode_documents
from gridcast.session import work_dir
from gridcast.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Send few documents at once to Python workers, as texts take much memory on both sides."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and come from sources that mostly do."""
    return keep_good_documents(docs)


@in_small_batches
def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across documents; those left without any word
    of their own go, as all of their lines stand in an earlier document."""
    cleaned = drop_repeated_lines(docs, count_col="_dropped")
    text = F.col("text")
    n_chars = F.when(F.col("_dropped") > 0, F.char_length(text)).otherwise(F.col("n_chars"))
    return cleaned.where((F.col("_dropped") == 0) | text.rlike(r"\S")).withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


@in_small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


@in_small_batches
def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


@in_small_batches
def piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as subword pieces."""
    return encode_documents(docs, dropout=0.1, seed=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        out = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
