"""Removal of passages that repeat within or across documents.

Texts are cut into sentences, and every run of several consecutive sentences is
hashed and counted over the whole corpus: from each sentence the shortest run
that holds ``least_words`` words, and the shortest one up to each sentence's end.  The
first document with a run (the smallest id, then the earliest place in it) keeps it;
elsewhere the sentences that the run covers are removed.  Text that no repeated run
covers stays as it was, character by character.

A passage may be copied from the middle of a long sentence, or be one.  So sentences of
more than ``least_words`` words are cut further, at places that their own words choose:
of any four words in a row, a new part begins at the one with the smallest hash.  These
parts count as sentences.  A copied passage so falls into the same parts wherever it
stands.

A repeated passage of whole sentences goes whole if it has ``least_words`` words.  One
that begins and ends within long sentences is found if it has six words more, and may
leave up to three words at its beginning and seven at its end.  Of one that begins or
ends within a short sentence, that sentence may stay.

Only (hash, id) pairs are grouped and joined.  Texts move once, to meet the
hashes to remove.

Defined cases: null texts stay null, and texts of fewer words than a run needs stay
whole.  A repeat that overlaps its first place (one word over and over) stays.
A document whose every word repeats becomes empty.  Rows that share an id
count as one document, so a passage that only they share stays in each.  Rows
with a null id come after all others.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.batches import few_rows
from recordflow.llm.storage import saved

#: A sentence with the white space after it: up to closing punctuation before a space, or a line end.
_SENTENCE = re.compile(r"(?:[^.!?。！？\n]++|[.!?](?![\s\"')\]]|$))*+(?:[.!?。！？]+[\"')\]]*|\n|$)\s*")
_WORD = re.compile(r"\s*\S+\s*")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_UNDO = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def sentences(text: str) -> list[str]:
    """The text cut after each sentence; joined again they are the text."""
    return [s for s in _SENTENCE.findall(text) if s]


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


class Runs(NamedTuple):
    """Runs of sentences in several texts, ordered by text, hash and place; words are counted through all texts."""

    span: np.ndarray  # hash
    text: np.ndarray  # number of the text
    at: np.ndarray  # first word
    to: np.ndarray  # word after the last
    first: np.ndarray  # first word of the first equal run in the same text
    text_ends: np.ndarray  # word after the last of each text


def _chosen(words: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Of any four words in a row within a sentence, the place of the one with the smallest hash (the last such)."""
    least = words & ~_LOW | _LOW - np.arange(len(words), dtype=np.uint64)
    for step in (1, 2):
        least = np.minimum(least[:-step], least[step:])
    return (_LOW - (least & _LOW))[sentence[:-3] == sentence[3:]].astype(np.int64)


def _run_hashes(words: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """A hash of the words of each run that does not depend on where it stands."""
    powers = lambda factor: np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(words), factor))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_FACTOR)[:-1])))
    return (sums[to] - sums[at]) * powers(_UNDO)[at] + (to - at).astype(np.uint64)


def sentence_runs(texts: list[str | None], least_words: int) -> Runs:
    hash_of, words, ends, text_ends = _WordHashes(), array("Q"), array("q"), array("q")
    for text in texts:
        for s in sentences(text or ""):
            words.extend(map(hash_of.__getitem__, s.split()))
            ends.append(len(words))
        text_ends.append(len(words))
    words, ends, text_ends = np.array(words, np.uint64), np.unique(np.array(ends, np.int64)), np.array(text_ends, np.int64)
    borders = np.unique(np.concatenate((np.zeros(1, np.int64), ends)))
    if len(words) > 3:
        sentence = np.searchsorted(ends, np.arange(len(words)), side="right")
        chosen = _chosen(words, sentence)
        long = np.diff(ends, prepend=0) > least_words
        borders = np.union1d(borders, chosen[long[sentence[chosen]]])
    following = np.searchsorted(borders, borders + least_words)
    begins = following < len(borders)
    before = np.searchsorted(borders, ends - least_words, side="right") - 1
    at = np.concatenate((borders[begins], borders[before[before >= 0]]))
    to = np.concatenate((borders[following[begins]], ends[before >= 0]))
    at, to = np.unique(np.stack((at, to)), axis=1)
    text = np.searchsorted(text_ends, at, side="right")
    within = to <= text_ends[text]
    at, to, text = at[within], to[within], text[within]
    span = _run_hashes(words, at, to)
    order = np.lexsort((at, span, text))
    span, text, at, to = span[order], text[order], at[order], to[order]
    new = np.ones(len(at), bool)
    new[1:] = (span[1:] != span[:-1]) | (text[1:] != text[:-1])
    first = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    return Runs(span.view(np.int64), text, at, to, first, text_ends)


def document_spans(docs: DataFrame, least_words: int, id_col: str, text_col: str) -> DataFrame:
    """(span, id): the distinct hashes of each row's runs of sentences."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = sentence_runs(batch.column(1).to_pylist(), least_words)
            new = found.at == found.first
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.span[new]), batch.column(0).take(pa.array(found.text[new]))], names=["span", "id"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(find, T.StructType([T.StructField("span", T.LongType()), texts.schema["id"]]))


def _without_words(text: str, gone: np.ndarray) -> str:
    parts, left = [], iter(gone.tolist())
    for s in sentences(text):
        words = _WORD.findall(s)
        parts.extend([w for w in words if not next(left)] if words else [s])
    return "".join(parts)


def without_spans(texts: list[str | None], elsewhere: list[np.ndarray | None], least_words: int) -> list[str | None]:
    """Each text without the sentences of runs that are in its ``elsewhere`` or stood earlier in this text."""
    found = sentence_runs(texts, least_words)
    repeats = found.at - found.first >= found.to - found.at
    borders = np.searchsorted(found.text, np.arange(len(texts) + 1))
    for foreign, lo, hi in zip(elsewhere, borders, borders[1:]):
        if foreign is not None:
            repeats[lo:hi] |= np.isin(found.span[lo:hi], foreign)
    total = int(found.text_ends[-1]) if len(texts) else 0
    begun = np.bincount(found.at[repeats], minlength=total + 1) - np.bincount(found.to[repeats], minlength=total + 1)
    gone = np.cumsum(begun) > 0
    rest = list(texts)
    for i in np.unique(found.text[repeats]):
        rest[i] = _without_words(texts[i], gone[found.text_ends[i - 1] if i else 0: found.text_ends[i]])
    return rest


def remove_repeated_passages(docs: DataFrame, least_words: int = 15,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns, and repeated passages removed from the text."""
    found = saved(document_spans(docs, least_words, id_col, text_col), "spans")
    owners = saved(
        found.groupBy("span").agg(F.min("id").alias("owner"), F.max("id").alias("last"),
                                  F.max(F.col("id").isNull()).alias("nameless"))
        .where("owner != last or (owner is not null and nameless)").select("span", "owner"),
        "repeated-spans",
    )
    foreign = found.join(owners, "span").where(~F.col("id").eqNullSafe(F.col("owner")))
    per_doc = foreign.groupBy("id").agg(F.collect_set("span").alias("_foreign_spans")).withColumnRenamed("id", "_span_id")

    names, at = docs.columns, docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            *columns, foreign = batch.columns
            hashes = [None if not h.is_valid else h.values.to_numpy() for h in foreign]
            columns[at] = pa.array(without_spans(columns[at].to_pylist(), hashes, least_words), columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    met = docs.join(per_doc, docs[id_col].eqNullSafe(per_doc["_span_id"]), "left")
    return met.select(*[docs[c] for c in docs.columns], "_foreign_spans").mapInArrow(clean, docs.schema)
