"""The corpus operators applied to whole tables, each with the settings used in production.

Every function takes the session and the folder of the tables (documents, embeddings, pages, labels)
and returns a row per input row. Long outputs, such as token ids and rewritten texts, are returned
as digests, so that two runs can be compared cheaply; the operators themselves return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.alignment import align_tokens, rate_links
from starforge.llm.bpe import decode_ids, encode_texts, ids_digest
from starforge.llm.embeddings import similar_vectors
from starforge.llm.language import score_texts
from starforge.llm.negatives import hard_negatives
from starforge.llm.packing import pack, token_pieces
from starforge.llm.quality import score_documents
from starforge.llm.rules import judge_documents
from starforge.llm.secrets import KINDS, scan_secrets, spans_text
from starforge.llm.simhash import near_duplicates
from starforge.llm.substrings import remove_repeats
from starforge.llm.texts import read_table
from starforge.llm.warc import read_archives, write_archives

SEQUENCE_TOKENS = 2048


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document encoded by the word vocabulary and decoded again: its token count and both digests."""
    path = _vocabulary("word_bpe_49k.json", tokenizers)
    ids = encode_texts(read_table(spark, source_dir, "documents").select("doc_id", "text"), path)
    return decode_ids(ids, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of SEQUENCE_TOKENS tokens."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(documents, _vocabulary("byte_bpe_50k.json", tokenizers), SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document after passages of 50 words held by an earlier document are cut."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, 50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among the near-duplicates it is linked with."""
    groups = near_duplicates(read_table(spark, source_dir, "documents"), shingle=4, max_bits=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page written to a WARC archive and read back: its payload's size and digest, and its record's type."""
    archives = write_archives(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return read_archives(archives, payloads=False).drop("payload")


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates (cosine of 0.9 or more) and the group it belongs to."""
    return similar_vectors(read_table(spark, source_dir, "embeddings"), 0.9)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score, learned from two thirds of the labels; the others are held out for tests."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_documents(read_table(spark, source_dir, "documents").select("doc_id", "text"), labels, ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds secrets. Its source is the owner, and the document itself the repository."""
    found = scan_secrets(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"), "source", "doc_id")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    named = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans_text(named), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def document_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's counts, and whether the quality rules learned from all labels keep it."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = judge_documents(read_table(spark, source_dir, "documents").select("doc_id", "text"), labels)
    return judged.drop("n_capitals", "n_exclamations")


def aligned_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level vocabulary (a) and the piece vocabulary (b) cut each document, and how usual its links are."""
    pieces = _vocabulary("piece_bpe_32k.model", tokenizers)
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(documents, _vocabulary("byte_bpe_50k.json", tokenizers), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return rate_links(aligned.select("*", digest).drop("groups"), pieces)


def vector_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh has the next label, so that labels cross clusters."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How likely each document is by word counts and by the self-attention model; one in seven is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = read_table(spark, source_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(documents, ~F.col("held_out"), _vocabulary("byte_bpe_50k.json", tokenizers))
