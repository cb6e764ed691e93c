"""Removal of runs of lines that repeat within or across documents.

A rolling hash over every two neighbouring lines cuts a text into chunks: wherever
the hash meets a condition, a new chunk begins.  The cuts depend on the lines
beside them alone, so a copied run is cut alike wherever it stands, and inserted
lines shift nothing.  A chunk that stands in several documents stays in the one with
the smallest id, and goes from the others.

A copied run may begin or end within a chunk, or be too short to hold one.  So
what no repeated chunk has taken is looked up by its pairs of neighbouring lines, which
stay and go by the same rule; a run of two lines is already found.  A chunk consists of
pairs, so chunks change no result: they spare looking up each pair of long copies.

In its own document a run stays at its first place.  Every removed line so still
stands in an earlier place.  Hashes only propose: a chunk or pair is removed when its
text equals the kept one's text byte by byte.

Hashes are grouped and joined without text; then the kept copies of repeated
chunks and pairs are fetched and sent to the documents that must compare them.

Defined cases: null texts stay null.  A single line that repeats between
differing neighbours stays, and so do runs of blank lines only.  A repeat that
overlaps its first place (three equal lines in a row) stays.  A document made
only of repeats becomes empty.  Rows that share an id count as one document.
Rows with a null id lose only what they repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import saved


#: On average a chunk begins after this many lines.
CUT_EVERY = 4


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _pair_hashes(lines: Column) -> Column:
    """The rolling hash of each line and the next; null where both are blank."""
    return F.transform(F.slice(lines, 2, F.size(lines)), lambda line, i: F.when(
        line.rlike(r"\S") | F.get(lines, i).rlike(r"\S"), F.xxhash64(F.get(lines, i), line)))


def _chunk_borders(hashes: Column) -> Column:
    """(first, last) line of every chunk: a cut follows a line whose hash with the next meets the condition, or is null."""
    cut = lambda h: F.coalesce(F.pmod(h, F.lit(CUT_EVERY)) == 0, F.lit(True))
    ends = F.filter(F.transform(hashes, lambda h, i: F.when(cut(h), i)), lambda i: i.isNotNull())
    return _let(F.concat(ends, F.array(F.size(hashes))), lambda ends: F.transform(
        ends, lambda end, i: F.struct(F.coalesce(F.get(ends, i - 1) + 1, F.lit(0)).alias("first"), end.alias("last"))))


def line_chunks(lines: Column) -> Column:
    """(chunk, pairs, border) per chunk: its hash if it has three lines or more, its pairs' hashes, and that of the pair it ends."""
    return _let(_pair_hashes(lines), lambda hashes: F.transform(_chunk_borders(hashes), lambda c: F.struct(
        F.when(c["last"] - c["first"] > 1, _chunk_hash(lines, c)).alias("chunk"),
        F.slice(hashes, c["first"] + 1, c["last"] - c["first"]).alias("pairs"),
        F.get(hashes, c["last"]).alias("border"))))


def _chunk_lines(lines: Column, chunk: Column) -> Column:
    return F.slice(lines, chunk["first"] + 1, chunk["last"] - chunk["first"] + 1)


def _chunk_hash(lines: Column, chunk: Column) -> Column:
    return F.xxhash64(F.lit("chunk"), _chunk_lines(lines, chunk))


def _units(lines: Column) -> Column:
    """Every pair and every chunk of three lines or more, as (hash, text, first line, last line)."""

    def of(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.when(h.isNotNull(), F.struct(
            h.alias("unit"), F.concat(F.get(lines, i), F.lit("\n"), F.get(lines, i + 1)).alias("text"), i.alias("at"), (i + 1).alias("to"))))
        chunks = F.transform(_chunk_borders(hashes), lambda c: F.when(c["last"] - c["first"] > 1, F.struct(
            _chunk_hash(lines, c).alias("unit"), F.array_join(_chunk_lines(lines, c), "\n").alias("text"),
            c["first"].alias("at"), c["last"].alias("to"))))
        return F.filter(F.concat(pairs, chunks), lambda u: u.isNotNull())

    return _let(_pair_hashes(lines), of)


def _without_repeats(lines: Column, elsewhere: Column) -> Column:
    """The lines, joined, without units that are in ``elsewhere`` or stood earlier among these lines."""
    foreign = F.transform(elsewhere, lambda u: F.struct(u["unit"], u["text"], F.lit(-2).alias("at"), F.lit(-2).alias("to")))

    def repeats(units: Column) -> Column:
        # Equal units follow each other by place, those from elsewhere first.
        same = lambda u, i: F.coalesce(F.get(units, i)["text"] == u["text"], F.lit(False))
        return F.filter(units, lambda u, i: (u["at"] >= 0) & same(u, i - 1) & (
            same(u, i - 2) | (u["at"] > F.get(units, i - 1)["to"])))

    found = _let(F.sort_array(F.concat(foreign, _units(lines))), repeats)
    gone = F.flatten(F.transform(found, lambda u: F.sequence(u["at"], u["to"])))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")


def _kept_units(lines: Column, own: Column) -> Column:
    """(hash, text) of the units whose hash is in ``own``, each once."""
    wanted = F.transform(own, lambda h: F.struct(
        h.alias("unit"), F.lit(None).cast("string").alias("text"), F.lit(-1).alias("at"), F.lit(-1).alias("to")))
    return _let(F.sort_array(F.concat(wanted, _units(lines))), lambda units: F.filter(
        units, lambda u, i: (u["at"] >= 0) & (F.get(units, i - 1)["at"] < 0)))


def _repeated(hashes: DataFrame, unit: str) -> DataFrame:
    """(unit, owner): the smallest id among the documents that share a unit."""
    groups = hashes.groupBy(F.col(unit).alias("unit")).agg(F.min("id").alias("owner"), F.max("id").alias("last"))
    return saved(groups.where("owner != last").select("unit", "owner"), f"repeated-{unit}")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns, and repeated runs of two or more lines removed from the text."""
    named = docs.where(F.col(id_col).isNotNull())
    chunks = saved(
        named.select(F.col(id_col).alias("id"), F.inline(_let(_lines(F.col(text_col)), line_chunks))), "line-chunks")
    chunk_owners = _repeated(chunks.where("chunk is not null"), "chunk")
    # Pairs inside a chunk that goes need no look-up of their own; the pair at its border does.
    met = chunks.where("chunk is not null").join(chunk_owners, F.col("chunk") == F.col("unit"), "left").withColumn(
        "pairs", F.when(F.col("id") != F.col("owner"), F.array().cast("array<bigint>")).otherwise(F.col("pairs")))
    rest = met.select("id", "pairs", "border").unionByName(chunks.where("chunk is null").select("id", "pairs", "border"))
    pairs = rest.select("id", F.explode(F.array_append("pairs", F.col("border"))).alias("pair")).where("pair is not null")
    pair_owners = _repeated(pairs, "pair")
    owners = chunk_owners.unionByName(pair_owners)
    hashes = met.where("owner is not null").select("id", "unit").unionByName(pairs.withColumnRenamed("pair", "unit"))
    # The same rows meet twice by id, first those that keep a unit, then those that must compare;
    # both meetings read one shuffle of the texts.
    kept = owners.groupBy(F.col("owner").alias("_line_owner")).agg(F.collect_set("unit").alias("_own"))
    kept_texts = named.join(kept, F.col(id_col) == F.col("_line_owner")).select(
        F.explode(_let(_lines(F.col(text_col)), lambda lines: _kept_units(lines, F.col("_own")))).alias("u"),
        F.col("_line_owner").alias("owner")).select("u.unit", "u.text", "owner")
    to_compare = (
        hashes.join(kept_texts, "unit").where("id != owner")
        .groupBy(F.col("id").alias("_line_id")).agg(F.collect_set(F.struct("unit", "text")).alias("_kept_elsewhere"))
    )
    met = named.join(to_compare, F.col(id_col) == F.col("_line_id"), "left").select(*[named[c] for c in named.columns], "_kept_elsewhere")
    none = F.array().cast("array<struct<unit:bigint,text:string>>")
    met = met.unionByName(docs.where(F.col(id_col).isNull()).withColumn("_kept_elsewhere", none))
    rest = _let(_lines(F.col(text_col)), lambda lines: _without_repeats(lines, F.coalesce("_kept_elsewhere", none)))
    return met.withColumn(text_col, rest).select(*docs.columns)
