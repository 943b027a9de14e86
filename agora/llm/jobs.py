"""Jobs over a folder of text tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.lineage import run_folder
from agora.llm import (
    chat_format,
    decontamination,
    filter_audit,
    ngram_join,
    page_text,
    piece_encoding,
    quality_classifier,
    quality_rules,
    resampling,
    secret_scan,
    sharding,
    token_files,
    warc,
)

QUALITY_THRESHOLD = 0.3
PIECE_MODEL, WORD_MODEL, END_ID = "piece_bpe_32k.model", "word_bpe_49k.json", 2


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled good, by the kernel ridge classifier."""
    scored = quality_classifier.classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        quality_classifier.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score",
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to SentencePiece ids and decoded again, as counts and digests."""
    model = tokenizer(PIECE_MODEL)
    decoded = piece_encoding.decode(piece_encoding.encode(table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontamination.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in bit-packed files, read back with place, count and check sum."""
    files = run_folder(spark, "token-files")
    manifest = token_files.write(table(spark, folder, "documents"), files, tokenizer(WORD_MODEL), END_ID)
    return token_files.read(manifest, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, access keys and long hex strings in each document."""
    found = secret_scan.scan_once(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.array_join(
        F.transform("secrets", lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))),
        ",",
    )
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = {
        f"n_{rule.kind}": F.size(kinds).cast("long") - F.size(F.array_remove(kinds, rule.kind))
        for rule in secret_scan.RULES
    }
    return found.withColumn("spans", spans).select(
        "doc_id", *[count.alias(name) for name, count in counts.items()],
        F.sha2("spans", 256).alias("base_sha256"), "spans",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard if there were one more."""
    tree = sharding.balanced(4, 2, 2)
    placed = sharding.assign(table(spark, folder, "documents"), tree)
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard")
    )


def chat_digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format chat records for training, and count and digest what reads back from the training text."""
    chats = chat_format.render(chat_format.canonical(records))
    read = chats.select(
        id_col,
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat_format.read_loss(F.col("formatted"), F.col("loss")), "").alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page, with lists and tables laid out."""
    return page_text.extract(table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return ngram_join.groups(table(spark, folder, "documents"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters keep and remove in every order, per language."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC archives and read back: size, digest, and the page with the same payload."""
    archives = run_folder(spark, "archives")
    records = warc.read(warc.write(table(spark, folder, "pages"), archives), archives)
    return records.filter(F.col("problem").isNull()).select(
        warc.page_id("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each document for a corpus that resembles the benchmark, and the ranks of those drawn."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
