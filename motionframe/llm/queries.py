"""Jobs of (spark, folder) over the corpus tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionframe.llm import (
    classifier,
    decontamination,
    fuzzy_lines,
    licenses,
    mixing,
    near_copies,
    phrases,
    quality_rules,
    resampling,
    set_joins,
    sharding,
    token_files,
    url_filter,
)
from motionframe.llm.common import table


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_copies.near_copy_classes(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    return token_files.written_and_read(table(spark, folder, "documents"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat another line, also when slightly changed."""
    return fuzzy_lines.line_report(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and distance."""
    found = decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("node")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_report(table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_report(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's quality score of every document."""
    return classifier.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by its url."""
    return url_filter.url_verdicts(table(spark, folder, "pages"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return phrases.collocations(table(spark, folder, "documents"))


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark texts."""
    return resampling.drawn_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group that it belongs to by overlap of shingles."""
    return set_joins.linked_documents(table(spark, folder, "documents"))
