"""The stages of the corpus pipeline, each on its own input."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordflow.llm import simhash
from test_text import tokenizer_path

STAGES = dict(corpus_pipeline.STAGES)
#: Made up for the test: 60 words that two documents share.
PASSAGE = " ".join(f"shared{i} words{i} stand{i} here{i}." for i in range(15))


def applied(spark, name, docs):
    return STAGES[name](spark, docs, None)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd_table(spark, docs):
    """Made-up rows with the columns of documents: nulls, empty and long texts, repeated rows, and extra columns."""
    long = " ".join(f"w{i % 977} x{i}." for i in range(20000))
    rows = [(1, None), (2, ""), (3, " ?! \n 12"), (4, long), (5, long.upper()), (6, "One line"), (6, "One line"),
            (None, "One line"), (None, None), (7, "é▁ ½ 🎉\x00 end  "), (8, "ONE line"), (9, "one line\n\none line\n")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "if(doc_id = 7, 'fr', if(doc_id = 4, null, 'en')) lang", "cast(null as string) source", "length(text) n_chars")
    made = made.select(*[F.col(f.name).cast(f.dataType) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in docs.schema])
    clashing = ["id", "digest", "fp", "component_id", "length", "start", "owner", "part", "kept", "ids", "sequence_id"]
    return made.select("*", *[F.lit(i).alias(c) for i, c in enumerate(clashing)])


@pytest.mark.parametrize("name", STAGES)
def test_odd_rows_and_no_rows(spark, odd_table, name):
    for source in (odd_table, odd_table.where("false")):
        got = applied(spark, name, source)
        rows = got.collect()
        if name == "packing":
            assert len(rows) >= source.where("doc_id is not null").select("doc_id").distinct().count()
        else:
            assert got.columns == source.columns and len(rows) <= source.count()
            assert {r.digest for r in rows} <= {1}


def test_documents_without_a_known_language_go(spark, docs):
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    letterless = docs.limit(5).withColumn("doc_id", -F.col("doc_id") - 1).withColumn("text", F.lit("12 ?! 34"))
    kept = ids(applied(spark, "language_id", docs.union(letterless)))
    lettered = ids(docs.where(F.col("text").rlike(r"\p{L}")))
    assert kept <= lettered and len(kept) >= 0.95 * len(lettered)


def test_the_largest_id_of_equal_texts_stays(spark, docs):
    copies = docs.limit(20).withColumn("doc_id", F.col("doc_id") + 10**9).withColumn("text", F.upper("text"))
    source = docs.union(copies)
    last = {}
    for r in source.collect():
        last[ascii_lower(r.text)] = max(r.doc_id, last.get(ascii_lower(r.text), r.doc_id))
    assert sorted(r.doc_id for r in applied(spark, "exact_dedup", source).collect()) == sorted(last.values())


def test_one_document_of_each_near_duplicate_group_stays(spark, docs):
    group = {r.id: r.component_id for r in simhash.near_duplicate_groups(docs, shingle=4, distance=4).collect()}
    kept = [r.doc_id for r in applied(spark, "near_dedup", docs).collect()]
    assert len(kept) < len(group)
    assert sorted(group[i] for i in kept) == sorted(set(group.values()))


def test_a_shared_passage_stays_once(spark, docs):
    own = lambda n: " ".join(f"only{n}x{i} in{n}x{i} this{n}x{i}." for i in range(20))
    rows = [(1, f"{own(1)} {PASSAGE} {own(2)}"), (2, f"{own(3)} {PASSAGE} {own(4)}"), (3, own(5)), (4, PASSAGE)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    got = {r.doc_id: r for r in applied(spark, "substring_dedup", made).collect()}
    assert sum(r.text.count("shared7 words7") for r in got.values()) == 1
    assert all(r.n_chars == len(r.text) for r in got.values()) and got[3].text == rows[2][1]
    assert all(f"only{n}x{i} " in got[1 + (n > 2)].text for n in (1, 2, 3, 4) for i in range(20))


def test_sequences_hold_the_tokens_of_every_document(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = {}
    for r in applied(spark, "packing", docs).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for r in docs.collect():
        ids = [i for _, piece in sorted(pieces.pop(r.doc_id)) for i in piece]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
    assert not pieces
