"""Near-duplicate documents by SimHash fingerprints.

A document's words are its runs of characters other than ASCII white space,
after lower-casing A-Z.  Every run of ``shingle`` words (repeats included; the
whole sequence if there are fewer words) is hashed with XXH64, and a bit of
the 64-bit fingerprint is set when over half of the hashes have it.  Documents
whose fingerprints differ in at most ``distance`` bits are linked, and linked
documents form groups.

Finding the links.  Fingerprints are cut into ``distance + spare`` blocks of
bits.  A close pair differs in at most ``distance`` blocks, so it agrees on some
choice of ``spare`` whole blocks.  Each distinct fingerprint is therefore filed
once under each such choice, equal keys meet, and their Hamming distances are
checked.  Groups need no list of all pairs: each meeting place reports a
spanning set of links only.  A place that holds more than ``crowd``
fingerprints is not compared pair by pair.  Its members are
filed again under every value within half the distance: a close pair shares at
least one such midpoint, and any two that share one are close.

Defined cases: a text that is null or has no words has fingerprint zero and is
linked like any other.  Copies share one fingerprint, so a large group of
copies costs one entry.  Rows with a null id take part and get the group of
their fingerprint; an id names a group only if it is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import saved
from recordflow.operators.components import connected_components

BITS = 64
_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], _SEED) for a, b in zip(starts, ends)), "<u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at: at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) per row, with the fingerprint as a signed bigint."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"))


def block_masks(distance: int, spare: int) -> list[int]:
    """One mask for each choice of ``spare`` out of ``distance + spare`` nearly equal blocks of bits."""
    cuts = np.linspace(0, BITS, distance + spare + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _spanning_links(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``distance`` bits that connect whatever all such links among ``fps`` connect."""
    left, right = [], []
    waiting = fps
    while len(waiting):
        near, waiting = waiting[:1], waiting[1:]
        while len(near) and len(waiting):  # grow one group outwards, each member reached by one link
            reached = np.full(len(waiting), -1)
            for k, fp in enumerate(near):
                reached[(reached < 0) & (np.bitwise_count(waiting ^ fp) <= distance)] = k
            hit = reached >= 0
            left.append(near[reached[hit]])
            right.append(waiting[hit])
            near, waiting = waiting[hit], waiting[~hit]
    empty = np.zeros(0, np.uint64)
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def _links_in_places(distance: int, crowd: int):
    """Turns rows (mask, key, fp) sorted by mask and key into links (a, b), or (a, null) for a member of a crowd."""

    def emit(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, members, crowded = None, np.zeros(0, np.uint64), False
        for batch in batches:
            mask, key, fp = (batch.column(i).to_numpy() for i in range(3))
            fp = fp.view(np.uint64)
            if not len(fp):
                continue
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            starts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(fp)]))
            # Only the first and last place of a batch can reach into another batch.
            ends = [0] if len(starts) == 1 else [0, len(starts) - 1]
            sizes = stops - starts
            sizes[ends] = 0
            inner = np.flatnonzero(sizes > 2).tolist()
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= distance]
            found = [(fp[pairs], fp[pairs + 1])]
            for i in [0, *inner, *ends[1:]]:
                here, part = (mask[starts[i]], key[starts[i]]), fp[starts[i]: stops[i]]
                if here != place:
                    if len(members) > 1 and not crowded:
                        found.append(_spanning_links(members, distance))
                    place, members, crowded = here, part, False
                elif not crowded:
                    members = np.concatenate((members, part))
                if crowded:
                    yield emit(part, None)
                elif len(members) > crowd:
                    yield emit(members, None)
                    members, crowded = members[:0], True
            yield emit(*(np.concatenate(x) for x in zip(*found)))
        if len(members) > 1 and not crowded:
            yield emit(*_spanning_links(members, distance))

    return run


def _midpoint_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) among distinct fingerprints ``a``, through values within half the distance of both.

    At most ``len(flips)`` fingerprints can share a midpoint, so no midpoint is
    ever crowded.
    """
    reach = (distance + 1) // 2
    flips = [_signed(sum(1 << b for b in bits)) for n in range(reach + 1) for bits in combinations(range(BITS), n)]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_flips = np.array(flips, np.int64)
        for batch in batches:
            for fp in batch.column(0).to_numpy():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(all_flips ^ fp), pa.array(np.full(len(all_flips), fp))], names=["key", "fp"])

    filed = crowded.select("a").mapInArrow(places, "key bigint, fp bigint").select(F.lit(0).alias("mask"), "key", "fp")
    return _meet(filed, distance, len(flips)).where("b is not null")


def _meet(filed: DataFrame, distance: int, crowd: int) -> DataFrame:
    """Bring rows (mask, key, fp) of equal mask and key together and link them."""
    return (
        filed.repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInArrow(_links_in_places(distance, crowd), "a bigint, b bigint")
    )


def fingerprint_links(fps: DataFrame, distance: int, spare: int = 3, crowd: int = 4096) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` lying within ``distance`` bits."""
    masks = F.array(*[F.lit(_signed(m)) for m in block_masks(distance, spare)])
    filed = fps.select("fp", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"), "fp")
    met = saved(_meet(filed, distance, crowd), "simhash-links")
    crowded = met.where("b is null").select("a").distinct()
    return met.where("b is not null").unionByName(_midpoint_links(crowded, distance))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp, component_id) per row; a component is named by its smallest id."""
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "simhash-prints")
    distinct = saved(prints.groupBy("fp").agg(F.min("id").alias("least")), "simhash-distinct")
    groups = connected_components(fingerprint_links(distinct, distance), "a", "b")
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    named = saved(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "simhash-names")
    by_print = saved(rooted.join(named, "root").select("fp", "component_id"), "simhash-groups")
    return prints.join(by_print, "fp").select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their group of near duplicates, with all their columns.

    Documents without an id all stay, since none can be named.
    """
    groups = near_duplicate_groups(docs, shingle, distance, id_col, text_col)
    stay = groups.where("id = component_id").select(F.col("id").alias("_stay_id"))
    named = docs.join(stay, docs[id_col] == stay["_stay_id"], "left_semi")
    return named.unionByName(docs.where(F.col(id_col).isNull()))
