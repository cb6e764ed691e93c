"""Business listings: fields that no spec declares, listings as they once were, and listings that double others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.json import JSON_OPTIONS, strip_one_cr
from recordflow.functions.text import usable_datetime
from recordflow.functions.utf8 import decode_utf8
from recordflow.operators.classify import classify_lines
from recordflow.operators.latest import latest_by_key
from recordflow.session import session_setting, shared_root
from recordflow.sources.tables import Warehouse
from recordflow.specs import BUSINESS

LINE_ORDER = ("file_ts", "path", "line_no")


def _undeclared(text: Column) -> Column:
    """Top-level fields that the business spec does not declare, as VARIANT values by name; a name's last value counts."""
    declared = F.array(*map(F.lit, BUSINESS.source_keys))

    def extras(fields: Column) -> Column:
        names = F.array_except(F.map_keys(fields), declared)
        from_end = lambda name: -F.array_position(F.reverse(F.map_keys(fields)), name).cast("int")
        return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(F.map_values(fields), from_end(name))))

    return F.get(F.transform(F.array(F.from_json(text, "map<string,variant>", JSON_OPTIONS)), extras), F.lit(0))


def load_listings_with_extras(lines: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Load business lines into ``table`` with all fields: those of the spec, and ``extra`` with every other one.

    SQL reaches them by path and type, as in
    ``try_variant_get(extra['attributes'], '$.WiFi', 'string')``.
    """
    data = classify_lines(lines.select(*LINE_ORDER, "value"), BUSINESS).where("error_kind is null")
    rows = data.select(*BUSINESS.columns, *LINE_ORDER, _undeclared(strip_one_cr(decode_utf8(F.col("value")))).alias("extra"))
    with session_setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):  # the last one counts
        warehouse.append(rows, table)
    return warehouse.read(table, rows.schema)


def business_attributes(listings: DataFrame) -> DataFrame:
    """(business_id, attribute, type, value): every member of ``attributes`` in each business's latest listing."""
    latest = latest_by_key(listings, ["business_id"], LINE_ORDER, ["extra"])
    members = F.expr("try_variant_get(extra['attributes'], '$', 'map<string,variant>')")
    named = latest.select("business_id", F.explode(members).alias("attribute", "member"))
    schema = F.coalesce(F.schema_of_variant("member"), F.lit("VOID"))
    kind = (
        F.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").otherwise("number")
    )
    text = F.when(kind == "string", F.try_variant_get("member", "$", "string")).when(kind != "null", F.to_json("member"))
    return named.select("business_id", "attribute", kind.alias("type"), text.alias("value"))


def reviews_with_listing_then(valid: DataFrame, history: DataFrame) -> DataFrame:
    """Every valid review with the version of its business's listing that was current when it was written.

    A business's versions, at most one per listing snapshot, travel as one row.
    They are written before the join, so that adaptive execution can split a
    business with very many reviews.
    """
    shared_root(valid.sparkSession)
    shown = F.struct("valid_from", "valid_to", F.col("stars").alias("listed_stars"),
                     F.col("review_count").alias("listed_reviews"), "is_open")
    versions = history.groupBy("business_id").agg(F.collect_list(shown).alias("versions")).checkpoint()
    written = valid.select("review_id", "business_id", usable_datetime(F.col("date")).alias("written_ts"))
    then = F.get(F.filter("versions", lambda v: (v["valid_from"] <= F.col("written_ts")) & (
        v["valid_to"].isNull() | (v["valid_to"] > F.col("written_ts")))), F.lit(0))
    return written.join(versions, "business_id", "left").withColumn("then", then).select(
        "review_id", "business_id", "written_ts", *[F.col("then")[c].alias(c) for c in (
            "valid_from", "listed_stars", "listed_reviews", "is_open")])


def listing_label(*parts: Column) -> Column:
    """Texts joined by spaces, lower-cased, with every run of other characters than letters and digits as one space."""
    joined = F.lower(F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts]))
    return F.trim(F.regexp_replace(joined, r"[^\p{L}\p{Nd}]+", " "))


def _signature(pieces: Column, word: int) -> Column:
    """Word ``word`` of a set's 256-bit signature, in which every piece sets one bit."""
    bit = lambda piece: F.xxhash64(piece).bitwiseAND(F.lit(255))
    own = F.filter(pieces, lambda piece: F.shiftright(bit(piece), 6) == word)
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, piece: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit(piece).bitwiseAND(F.lit(63)).cast("int"))))


def _may_be_similar(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """(a, b) of the sets in two blocks whose signatures differ in no more bits than ``least`` allows.

    Sets that share ``least`` of all their pieces have at most
    (1 - least) / (1 + least) of the sum of their sizes in only one of them, and
    each such piece changes one bit at most.
    """
    rows = rows.sort_values("size", kind="stable")
    alone = rows["i"].iloc[0] == rows["j"].iloc[0]
    left, right = (rows, rows) if alone else (rows[rows["block"] == rows["i"]], rows[rows["block"] == rows["j"]])
    share = (1 - least) / (1 + least)
    words = [side[["w0", "w1", "w2", "w3"]].to_numpy().view(np.uint64) for side in (left, right)]
    short = [np.bitwise_or.reduce(w, axis=1) for w in words]  # all bits folded to 64, to pass most pairs over quickly
    sizes, others = left["size"].to_numpy(), right["size"].to_numpy()
    # Limits are rounded up, and over 64 bits no more than 64 can differ.
    own, allowed = (np.minimum(np.ceil(share * s), 64).astype(np.uint8) for s in (sizes, others))
    first = np.searchsorted(others, sizes * least - 1e-6)
    last = np.searchsorted(others, sizes / least + 1e-6, side="right")
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for n in range(len(left)):
        start = max(first[n], n + 1) if alone else first[n]
        near = start + np.flatnonzero(np.bitwise_count(short[1][start:last[n]] ^ short[0][n]) <= allowed[start:last[n]] + own[n])
        differ = np.bitwise_count(words[1][near] ^ words[0][n]).sum(axis=1)
        near = near[differ <= share * (sizes[n] + others[near]) + 1e-6]
        if len(near):
            found.append((np.full(len(near), n), near))
    a, b = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"a": left["number"].to_numpy()[a], "b": right["number"].to_numpy()[b]})


def similar_sets(sets: DataFrame, least: float, block_rows: int = 1 << 14) -> DataFrame:
    """(a, b, similarity) of all pairs of ``sets`` (id, pieces) whose shared pieces are ``least`` of all their pieces.

    The sets of a language share most of their pieces with very many others, so
    no piece tells which ones to compare.  Instead the sets are dealt into blocks
    of about ``block_rows``, and every two blocks meet in a task that compares
    signatures of 256 bits, which takes a few nanoseconds a pair.  The few pairs
    that remain are compared piece by piece.  Work grows with the square of the
    number of sets, memory doesn't.
    """
    spark = sets.sparkSession
    shared_root(spark)
    sets = sets.where("size(pieces) > 0").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    blocks = max(8, -(-sets.count() // block_rows))
    signed = sets.select("number", F.size("pieces").alias("size"), *[_signature(F.col("pieces"), w).alias(f"w{w}") for w in range(4)],
                         F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int").alias("block")).checkpoint()
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meeting = signed.withColumn("other", other).select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    tasks = min(blocks * (blocks + 1) // 2, 2000)
    met = meeting.drop("other").repartition(tasks, "i", "j").groupBy("i", "j").applyInPandas(
        lambda rows: _may_be_similar(rows, least), "a long, b long").checkpoint()
    side = lambda name: sets.select(F.col("number").alias(name), F.col("id").alias(f"id_{name}"), F.col("pieces").alias(f"pieces_{name}"))
    common = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = common / (F.size("pieces_a") + F.size("pieces_b") - common)
    return met.join(side("a"), "a").join(side("b"), "b").select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), similarity.alias("similarity")).where(
        F.col("similarity") >= least)


def duplicate_listings(latest: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of businesses whose name, address and city are nearly the same, by shared three-letter pieces.

    Businesses with equal labels are compared once and paired at the end.
    """
    label = listing_label(*map(F.col, ("name", "address", "city")))
    named = latest.select("business_id", label.alias("label")).where(F.length("label") >= 3)
    shared_root(latest.sparkSession)
    named = named.checkpoint()
    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("label") - 2), lambda i: F.substring("label", i, F.lit(3))))
    pairs = similar_sets(named.select(F.col("label").alias("id")).distinct().select("id", F.expr("id").alias("label")).select(
        "id", pieces.alias("pieces")), least)
    both = pairs.unionByName(named.groupBy(F.col("label").alias("a")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "a", F.col("a").alias("b"), F.lit(1.0).alias("similarity"))).checkpoint()
    ids = lambda label, name: named.select(F.col("label").alias(label), F.col("business_id").alias(name))
    met = both.join(ids("a", "x"), "a").join(ids("b", "y"), "b").where("x != y and (a != b or x < y)")
    return met.select(F.least("x", "y").alias("business_id"), F.greatest("x", "y").alias("other_business_id"), "similarity")
