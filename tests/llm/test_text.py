import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import langid, licenses, packing, subwords


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = langid.train(docs.where(~held))
    rows = docs.where(held & F.col("text").rlike(r"\p{L}")).select("lang", langid.predict_language(model, docs.text).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in rows) >= 0.97 * len(rows)
    assert sum(r.p.rejected for r in rows) <= 0.02 * len(rows)


def test_language_odd_rows(odd_docs, no_docs):
    for source in (odd_docs, no_docs):
        model = langid.train(source)
        got = odd_docs.select("text", langid.predict_language(model, odd_docs.text).alias("p")).collect()
        for r in got:
            known = source is odd_docs and any(c.isalpha() for c in r.text or "")
            assert (r.p.lang_pred in ("en", "fr")) if known else (tuple(r.p) == ("und", 0.0, True))


def plain_license_places(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    places = sorted((i, label) for label, p in phrases.items() for i in range(len(words))
                    if words[i: i + len(p.split())] == p.split())
    return len(words), places


def test_license_phrases_match_plain_python(spark, data_dir, odd_docs):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program"
    extra = spark.createDataFrame([
        (-1, "CC BY cc-by. cc by,mit license MIT  License mit licenses"), (-2, f"x {notice}"), (-3, "GNU general public"),
        (-4, "é apache\nlicense apache license Apache-License gnu GNU General Public License")], "doc_id bigint, text string")
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    docs = docs.union(extra).union(odd_docs.select("doc_id", "text").where("doc_id is null").selectExpr("-9", "text").limit(1))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = 0
    for r in licenses.license_report(docs).collect():
        n, places = plain_license_places(texts[r.doc_id])
        labels = ",".join(sorted({label for _, label in places}))
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (n, len(places), *ends, labels)
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(",")) and (r.score == 1 or not places)
        found += bool(places)
        if r.doc_id == -2:
            assert r.labels == "mit" and 0.8 < r.score < 1
    assert found > 10


def test_license_empty_table(no_docs):
    assert licenses.license_report(no_docs).count() == 0


def test_pieces_hold_every_id_once(docs, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    marked = docs.limit(3).withColumn("text", F.concat(F.lit("a <|endoftext|> b<|endoftext|>"), "text", F.lit("\n<|endoftext|>")))
    for source in (docs, marked, odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        rows = packing.pack(source, tokenizer_path("byte_bpe_50k.tiktoken"), longest=256).collect()
        pieces = {}
        for r in rows:
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert len(ids) == r.length and r.length <= 256 and r.length & (r.length - 1) == 0
            pieces.setdefault(r.id, []).append((r.start, ids, r.doc_tokens))
        for r in source.collect():
            whole = [i for _, ids, _ in sorted(pieces[r.doc_id]) for i in ids]
            assert whole == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
            assert {n for *_, n in pieces[r.doc_id]} == {len(whole)}
        by_id = sorted(rows, key=lambda r: r.sequence_id)
        assert [r.sequence_id for r in by_id] == list(range(len(rows)))
        assert [r.length for r in by_id] == sorted((r.length for r in rows), reverse=True)


def test_packing_an_empty_table(no_docs):
    assert packing.pack(no_docs, tokenizer_path("byte_bpe_50k.tiktoken")).count() == 0


def test_piece_lengths():
    assert packing.piece_lengths(2 * 8 + 5, 8) == [8, 8, 4, 1]
    assert packing.piece_lengths(1, 8) == [1]


@pytest.fixture(scope="module")
def codec():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        return subwords.PieceCodec(f.read())


def test_encoding_equals_the_library(codec, docs):
    for r in docs.collect():
        assert codec.encode(r.text) == codec.library.encode(r.text, add_eos=True)


def test_encoding_of_made_up_strings(codec):
    rng = random.Random(1)
    parts = ["a", "the", "tion", "  ", "   ", "é", "ß", "中", "の", "\n", "\t", "12", "'s", "_", "▁", "<s>", "<0x41>", "½", "²", "²."]
    parts += ["🎉", "ö", "//", "....", "THE", "ǅ", "\x00", "​", "\xa0", "हिन्दी", *"etaoin shrdlu .,;"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30))) + " " * rng.choice([0, 0, 1, 15, 40]) + rng.choice(parts)
        assert codec.encode(text) == codec.library.encode(text, add_eos=True), repr(text)


def test_columns_round_trip(odd_docs, no_docs):
    model = tokenizer_path("piece_bpe_32k.model")
    for source in (odd_docs, no_docs):
        ids = source.select("text", subwords.encode_pieces(source.text, model).alias("ids"))
        got = ids.select("text", "ids", subwords.decode_pieces(ids.ids, model).alias("back")).collect()
        assert Counter(r.back for r in got) == Counter((r.text or "").replace("▁", " ") for r in got)
        assert all(r.ids[-1] == 2 for r in got)
