"""Prepares ``documents`` for training: filter, drop copies and leaks, mix sources, write tokens.

Each stage is a function of (spark, docs, folder). Its result is written as Parquet and read
again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motionframe.llm import decontamination, mixing, near_copies, quality_rules, token_files
from motionframe.llm.common import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies one document stays."""
    return near_copies.keep_one_of_each(docs)


def drop_leaking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold an item of ``benchmark`` go."""
    return decontamination.drop_leaking(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents come as often as their source's target weight asks for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files are written; the result tells each document's place in them."""
    return token_files.written_and_read(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_leaking),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
