"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes
it as Parquet in the cluster's shared folder and hands what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import exact, langid, packing, sentences, simhash
from recordflow.llm.queries import held_out, new_digest_index, tokenizer_file
from recordflow.llm.storage import saved


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects; null or letterless texts are among them."""
    model = langid.train(docs.where(~held_out()))
    verdict = langid.predict_language(model, F.col("text"))
    return docs.withColumn("_language", verdict).where("not _language.rejected").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.deduplicate(docs, new_digest_index(spark))


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=4, distance=4)


def distinct_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that another document already holds; documents left without text go."""
    cleaned = sentences.remove_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).where(r"text rlike '\\S'")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of token ids, each of a power-of-two length and from one document."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), longest=1024).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_content),
    ("substring_dedup", distinct_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
