"""Corpus jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm import jaccard_join, line_dedup, packing, quality, search, secrets, sentence_pieces, token_counts, token_files, toxicity, vector_codes
from arenalake.session import work_folder


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token files and list each document as the files hold it."""
    folder = work_folder(spark, "token_files")
    token_files.write_token_files(documents(spark, root), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)

    def digest(views: list[np.ndarray]) -> dict:
        return {"ids_crc32": pa.array([zlib.crc32(v.astype("<u4")) for v in views], pa.int64())}

    return token_files.map_documents(spark, folder, digest, "ids_crc32 long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.packed(documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def documents_without_frequent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines found in ten documents or more; digest what each document keeps."""
    kept = line_dedup.drop_frequent_lines(documents(spark, root), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets.scan(documents(spark, root))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by a Jaccard similarity of 0.8 over five-word shingles."""
    return jaccard_join.near_duplicates(documents(spark, root), n=5, percent=80)


def unseen_label(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of the labels that aren't held out."""
    docs, held_out = documents(spark, root).select("doc_id", "text"), unseen_label(F.col("doc_id"))
    model = quality.fit(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    scores = quality.scored(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents and mark those over 512."""
    return token_counts.token_counts(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), limit=512)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents as sentence pieces, decode them again, and digest both."""

    def digest(ids: list[np.ndarray], texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "n_pieces": pa.array([len(x) for x in ids], pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64()),
            "decoded_sha256": pa.array([hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in texts], pa.string()),
        }

    model = tokenizer_file("piece_bpe_32k.model")
    return sentence_pieces.map_pieces(documents(spark, root), model, digest, "n_pieces long, ids_crc32 long, decoded_sha256 string")


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 50."""
    docs = documents(spark, root)
    asked = docs.filter("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.top_documents(docs, asked, k=10)


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Compress all embeddings to codes of eight parts, with the digest of the codebooks on every row."""
    codes, books = vector_codes.compressed(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256((books.text if books else "").encode()).hexdigest()
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of the labels that aren't held out; 0.7 and more counts as toxic."""
    docs, held_out = documents(spark, root).select("doc_id", "text"), unseen_label(F.col("doc_id"))
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out))
    scores = toxicity.scored(docs, model, "score")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
