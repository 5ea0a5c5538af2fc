"""Runnable text jobs: each reads its tables under ``data_dir`` and applies one operation to all of their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.decontamination import find_test_items
from dockline.llm.infill import original_text, to_infill
from dockline.llm.licences import find_licences, licence_summary
from dockline.llm.mixing import mix_sources
from dockline.llm.neighbours import link_near_vectors
from dockline.llm.ngram_join import near_duplicate_groups
from dockline.llm.perplexity import judge_quality
from dockline.llm.prefix_trie import build_trie, end_digests
from dockline.llm.sharding import shuffle_into_shards
from dockline.llm.subwords import encode
from dockline.llm.tables import table
from dockline.llm.toxicity import score_toxicity
from dockline.llm.warc import archive_summary, read_archive, write_archive
from dockline.session import new_work_dir


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 per cent of their four-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that hold at least 80 per cent of a benchmark item's five-word shingles."""
    return find_test_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), width=5, percent=80)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the licence phrases and notices in every document."""
    return licence_summary(find_licences(table(spark, data_dir, "documents")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents' sources as evenly as two passes over a source allow; one row for each use of a document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_passes=2.0).drop("text")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards; which shard a document goes to depends on its id and the number of shards."""
    placed = shuffle_into_shards(table(spark, data_dir, "documents").select("doc_id", "text"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's text for toxicity; a quarter of the labels is held out of training, to measure on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out), columns=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted")
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and report every record."""
    folder = new_work_dir(spark, "archive")
    write_archive(table(spark, data_dir, "pages"), folder)
    return archive_summary(read_archive(spark, folder, payload="verify"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by a language model of the documents labelled as good."""
    trusted = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return judge_quality(table(spark, data_dir, "documents"), trusted)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label whose cosine is at least 0.98."""
    return link_near_vectors(table(spark, data_dir, "embeddings"), threshold=0.98)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with a vocabulary file and decode it again; count and fingerprint both.

    Without a file, it is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokens = encode(table(spark, data_dir, "documents").select("doc_id", "text"), content, decoded_column="decoded")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for filling in its middle, restore it, and fingerprint both."""
    made = to_infill(table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("infill_units").alias("n"),
        F.col("infill_form").alias("form"),
        "prefix_chars",
        "middle_chars",
        F.sha2("infill", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("infill"), F.col("infill_form")), 256).alias("restored_sha256"),
    )


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of all beginnings that conversations share, with a fingerprint of the conversations that end at each node."""
    trie = build_trie(turns, conversations)
    nodes = trie.nodes.join(end_digests(trie.ends), "node", "left")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
