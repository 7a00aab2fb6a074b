"""The corpus operators applied to whole tables, with production parameters.

Every function takes ``(spark, data_dir)``.  Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import (hard_negatives, html_text, language_mixture, line_runs, merkle, packing, pieces, quality,
                           seating_model, secrets, similar_texts, top_products, toxicity)
from hourglass.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_of(column: str, parts: int):
    """A row's part, from 0 to ``parts - 1``, by the CRC-32 of an id's digits."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector by inner product."""
    return top_products.top_products(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_pieces(packing.encode_pieces(docs, tokenizer_file("word_bpe_49k.json")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", share_of("doc_id", 4) == 2)
    model = language_mixture.learn_languages(docs.where(~F.col("held_out")))
    return language_mixture.identify_language(docs.drop("lang"), model).drop("text")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with a SentencePiece model, checked against the original."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_pieces", F.crc32("pieces").alias("ids_crc32"), "same_ids", "round_trip")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_lines(docs)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar_texts.group_similar(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", share_of("doc_id", 7) == 2)
    scored = seating_model.score_texts(docs)
    return scored.withColumn("held_out", share_of("doc_id", 7) == 2)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree of the table, proved for a copy in which a third is altered.

    A third of the documents, chosen by id, are lower-cased in the copy; a proof
    holds for a document that was left as it is and fails for an altered one.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "lang", merkle.digest_of(*fields, "text").alias("leaf"),
                         F.when(share_of("doc_id", 3) == 0, merkle.digest_of(*fields, altered)).alias("copy"))
    proved = merkle.manifest(leaves, "lang", "doc_id", "leaf")
    folded = merkle.refold(F.coalesce("copy", "leaf"), "proof")
    return (proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof").alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of the labels is wrong on purpose, as in real data."""
    rows = read_table(spark, data_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", shifted), F.col("id") % 100 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is; the labels of a fifth of them are held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(share_of("doc_id", 5) != 0)
    examples = toxicity.learn_examples(docs, labels)
    scored = toxicity.score_toxicity(docs, examples)
    return scored.select("doc_id", (share_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "evidence")
