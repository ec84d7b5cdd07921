"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
kept and ``root`` the folder of tables, and returns the documents that go on
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm import jaccard_join, line_dedup, packing, quality, secrets
from arenalake.llm.queries import tokenizer_file, unseen_label
from arenalake.session import work_folder


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text in ``row``, where no operator's own columns can replace them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``kept`` with the columns of ``docs``."""
    return kept.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely good than not. Null texts are scored as empty ones; repeated rows fare alike."""
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~unseen_label(F.col("doc_id")))
    kept = quality.scored(_set_aside(docs), quality.fit(docs, labels), "quality_score").filter("quality_score >= 0.5")
    return _restored(kept, docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines in ten documents or more stay in one; documents that this leaves without text go.

    Null texts become empty and stay, as nothing was dropped from them.
    """
    kept = line_dedup.drop_frequent_lines(_set_aside(docs), min_docs=10, keep_one=True)
    return _measured(_restored(kept.filter((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.SPACES)) != "")), docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id.

    Ids should be unique. Rows that share one go only if all of them are copies
    of other documents, so that no text is lost. Null and empty texts stay.
    """
    is_copy = F.bool_and(F.col("doc_id") != F.col("component_id"))
    copies = jaccard_join.near_duplicates(docs).groupBy("doc_id").agg(is_copy.alias("is_copy")).filter("is_copy").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials replaced; prose and code that only mention one stay as they are."""
    return _measured(_restored(secrets.redacted(_set_aside(docs)), docs))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens; null and empty texts give their end token alone."""
    return packing.packed(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("shared lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each is written and read again, so a lost executor repeats one stage at most."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
