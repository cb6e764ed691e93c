"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    exact, langid, licenses, lines, merkle, neighbours, packing, sentences, sharding, simhash, vectors,
)
from recordflow.llm.batches import few_rows
from recordflow.llm.subwords import codec


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_digest_index(spark: SparkSession) -> exact.DigestIndex:
    """An empty index under a name of its own, for runs that have no earlier batches."""
    return exact.DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", buckets=16)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier place, already holds."""
    return sentences.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model trained on those not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    model = langid.train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", langid.predict_language(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=4, distance=4).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.binary_pieces(
        _table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), longest=1024)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.numbered_sequences(narrow).select(
        F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.lit(0).cast("bigint").alias("offset"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document, or an earlier place, already holds."""
    return lines.remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def subword_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them, as counts and digests."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        decimal = [str(i) for i in range(len(pieces.text_of))]
        sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in few_rows(batches):
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = pieces.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(sha256(" ".join([decimal[i] for i in ids])))
                of_text.append(sha256(pieces.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _table(spark, tables_dir, "documents").select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def metadata_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, close in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.hilbert_shards(rows, ["source", "lang", "size"], 16, tie="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product with each vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id of the equal text that stays and the size of its group."""
    report = exact.duplicate_report(_table(spark, tables_dir, "documents"), new_digest_index(spark))
    return report.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def check_copies(docs: DataFrame, copied_col: str) -> DataFrame:
    """Every document's proof against the manifest's root, and whether its text as copied still matches it.

    ``copied_col`` holds the text of the copy; the manifest is built from the documents themselves.
    """
    leaf = lambda text: merkle.leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col(text))
    changed = ~F.col("text").eqNullSafe(F.col(copied_col))  # equal texts need no second digest
    manifest = merkle.build_manifest(
        docs.select("doc_id", "lang", leaf("text").alias("leaf"), F.when(changed, leaf(copied_col)).alias("copied")), "doc_id", "lang")
    proofs = manifest.prove().select("row.*", "subroot", "root", "path")
    folded = merkle.folded_root(F.coalesce("copied", "leaf"), "path")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest("path").alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's close neighbours (cosine of 0.95 or more) as a count, and the group they form."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), least_cosine=0.95)
