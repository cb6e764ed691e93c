"""Licence notices found through a positional index of their rarest words.

Every licence template is a sequence of words.  Document frequencies over the
whole corpus say which of a template's words are rarest; only those are looked
up in a document.  Each hit names the templates that hold the word and where,
so hit position minus template position is the place where the template would
start.  A template is a candidate where all of its looked-up words agree on
that start, and it counts if its mandatory key phrases stand there word by word.

Short *phrases* are matched whole.  Longer *notices* are matched by their key
phrases, and the share of their words found in place is their score, so small
edits elsewhere do not hide them.

Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.
Everything is one pass of built-in expressions without a shuffle, plus one
grouped count of template words.

Defined cases: a text that is null or has no words has zero words, no labels,
null places and score 0.  Repeated rows give repeated results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.exact import folded

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence's label, its words, and the phrases that must stand in place; no keys: the whole text must."""

    label: str
    text: str
    keys: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()

    def key_spans(self) -> list[tuple[int, list[str]]]:
        """(position in the template, words) of each mandatory phrase."""
        spans = []
        for key in self.keys or (self.text,):
            words = key.split()
            at = next(i for i in range(len(self.words)) if self.words[i: i + len(words)] == words)
            spans.append((at, words))
        return spans


PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

NOTICES = (
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("hereby granted free of charge", "obtaining a copy")),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file "
             "except in compliance with the license", ("apache license version 2 0", "except in compliance")),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license", ("redistribute it and or modify it", "gnu general public license")),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms", "are permitted")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted", ("distribute this software for any purpose", "hereby granted")),
    Template("mpl", "mozilla public license"),
)


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(folded(text), _BREAKS), "")


def word_frequencies(docs: DataFrame, words: set[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each of ``words`` occurs, over all documents."""
    present = F.array_distinct(F.filter(text_words(F.col(text_col)), lambda w: w.isin(sorted(words))))
    counts = docs.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in words} | {r["word"]: r["count"] for r in counts}


def rare_words(template: Template, frequency: dict[str, int], n: int) -> list[tuple[str, int]]:
    """The template's ``n`` rarest distinct words among its mandatory ones, as (word, position)."""
    places = {w: at + i for at, words in reversed(template.key_spans()) for i, w in reversed(list(enumerate(words)))}
    return sorted(places.items(), key=lambda p: (frequency[p[0]], p[0]))[:n]


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES, lookups: int = 2) -> DataFrame:
    """``docs`` plus a struct ``licenses``: n_words and ``found``, an array of (template, label, start, share).

    ``template`` counts through ``phrases``, then ``notices``; ``start`` is a
    word position from 0; ``share`` is the part of the template's words in place.
    """
    templates = [*phrases, *notices]
    frequency = word_frequencies(docs, {w for t in templates for _, key in t.key_spans() for w in key}, text_col)
    looked_up = [rare_words(t, frequency, lookups) for t in templates]
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, chosen in enumerate(looked_up):
        for word, at in chosen:
            postings.setdefault(word, []).append((number, at))

    index = F.create_map(*[
        c for word, where in postings.items()
        for c in (F.lit(word), F.array(*[F.struct(F.lit(t).alias("t"), F.lit(at).alias("at")) for t, at in where]))
    ])
    table = F.array(*[
        F.struct(
            F.lit(t.label).alias("label"), F.lit(len(chosen)).alias("hits"),
            F.array(*map(F.lit, t.words)).alias("words"),
            F.array(*[F.struct(F.lit(at).alias("at"), F.array(*map(F.lit, key)).alias("key"))
                      for at, key in t.key_spans()]).alias("keys"),
        ) for t, chosen in zip(templates, looked_up)
    ])

    def starts(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(list(postings)), i)), lambda i: i.isNotNull())
        return F.flatten(F.transform(hits, lambda i: F.transform(
            F.element_at(index, F.get(words, i)), lambda p: F.struct(p["t"].alias("t"), (i - p["at"]).alias("start")))))

    def agreed(places: Column) -> Column:
        """Distinct places at which as many looked-up words agree as their template has."""
        ordered = F.array_sort(places)
        needed = lambda p: F.get(table, p["t"])["hits"]
        return F.filter(ordered, lambda p, i: (p["start"] >= 0) & F.get(ordered, i + needed(p) - 1).eqNullSafe(p))

    def in_place(words: Column, p: Column) -> Column:
        return F.forall(F.get(table, p["t"])["keys"],
                        lambda k: F.slice(words, p["start"] + k["at"] + 1, F.size(k["key"])) == k["key"])

    def verdict(words: Column, p: Column) -> Column:
        t = F.get(table, p["t"])
        here = F.filter(t["words"], lambda w, i: F.get(words, p["start"] + i).eqNullSafe(w))
        return F.struct(p["t"].alias("template"), t["label"].alias("label"), p["start"].cast("long").alias("start"),
                        (F.size(here) / F.size(t["words"])).alias("share"))

    # Each step is a column of its own behind a one-row generator, so none is computed again for every use.
    step = lambda df, name, value: df.select("*", F.explode(F.array(value)).alias(name))
    out = step(docs.drop("licenses").select(F.struct("*").alias("_doc")), "_words", text_words(F.col(f"_doc.{text_col}")))
    out = step(out, "_places", starts(F.col("_words")))
    out = step(out, "_agreed", agreed(F.col("_places")))
    words = F.col("_words")
    found = F.transform(F.filter("_agreed", lambda p: in_place(words, p)), lambda p: verdict(words, p))
    return step(out, "licenses", F.struct(F.size("_words").cast("long").alias("n_words"), found.alias("found"))).select(
        "_doc.*", "licenses")


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, places of the short phrases, and all labels with the best share of a template found."""
    n = len(PHRASES)
    found = F.col("licenses.found")
    base = F.filter(found, lambda f: f["template"] < n)
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(F.transform(a, lambda f: f["label"]))), ",")
    return scan_licenses(docs.select(id_col, text_col), text_col).select(
        id_col, F.col("licenses.n_words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["start"])).alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda f: f["share"])), F.lit(0.0)).alias("score"),
    )
