"""Raw documents to token ids for training: good texts, each once, without benchmark passages or secrets.

Each stage takes the documents that the one before kept and works on all of
them. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.lineage import materialize
from agora.llm import decontamination, jobs, ngram_join, piece_encoding, quality_classifier, secret_scan


def _numbered(docs: DataFrame) -> DataFrame:
    """Stored documents with ``_row``, a number of each row's own that is the same at every reading."""
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    files = sorted(row[0] for row in placed.select("_file").distinct().collect())
    firsts = docs.sparkSession.createDataFrame([(file, k << 40) for k, file in enumerate(files)], "_file string, _first long")
    numbered = placed.join(F.broadcast(firsts), "_file")
    return numbered.select(*docs.columns, (F.col("_first") + F.col("_index")).alias("_row"))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``_row`` isn't in ``dropped``."""
    return numbered.join(dropped.select("_row"), "_row", "left_anti").drop("_row")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier scores below the threshold."""
    rows = _numbered(docs)
    scored = quality_classifier.classify(rows, jobs.table(spark, folder, "labels"), "_row")
    return _without(rows, scored.filter(F.col("score") < jobs.QUALITY_THRESHOLD))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id, a null id last."""
    rows = _numbered(docs)
    grouped = materialize(ngram_join.groups(rows, "_row"), "document-groups")
    several = grouped.groupBy("component_id").count().filter("count > 1").select("component_id")
    members = grouped.join(several, "component_id").join(rows.select("_row", "doc_id"), "_row")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min_by("_row", place).alias("_kept"))
    return _without(rows, members.join(kept, "component_id").filter("_row != _kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    rows = _numbered(docs)
    found = decontamination.find(rows, jobs.table(spark, folder, "benchmark"), "_row")
    return _without(rows, found.filter("n_hit > 0"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts a mark in place of passwords, access keys and tokens, and corrects the length; all documents stay."""
    clean = secret_scan.redact(secret_scan.scan_once(docs).withColumn("_secrets", F.size("secrets")))
    changed = F.when(F.col("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    return piece_encoding.encode(docs, jobs.tokenizer(jobs.PIECE_MODEL))


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each keeps is stored before the next begins."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus-stage")
    return docs
