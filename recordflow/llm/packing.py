"""Training sequences of power-of-two lengths that never cross documents.

Each document's token ids, closed by an end id, are cut into as many pieces of
``longest`` tokens as fit, and the rest into one piece per binary digit of its
length.  Every piece is a sequence of its own, full to the last token, so there
is no padding at all and no attention across documents.  Sequences of equal
length are numbered consecutively, longest first, so a training run can read
one length after another, or mix lengths, with even batches.

Token ids are those of a byte-level BPE vocabulary given as ranks.  Special tokens
that are spelt out in a text get their own ids, as the vocabulary's tokenizer gives them.

Defined cases: a text that is null or empty is the end id alone.  Rows that
repeat an id are packed each on its own.  An empty table gives no sequences.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.batches import few_rows
from recordflow.llm.ordering import with_global_position
from recordflow.llm.storage import saved

#: How the vocabulary's tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Special tokens of the vocabulary and their ids; rank files leave them out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@cache
def byte_pair_encoding(ranks: bytes):
    """A tokenizer from the content of a rank file."""
    import tiktoken

    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens=SPECIAL_TOKENS,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as whole pieces of ``longest``, then one piece per binary digit of the rest, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def binary_pieces(docs: DataFrame, ranks_file: str, longest: int = 1024, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces: id, start, length, doc_tokens and ids (little-endian unsigned 32-bit).

    ``part`` and ``nth`` say which task made a piece and how many of the same
    length that task had made before.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    ranks = Path(ranks_file).read_bytes()
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, made, part = partial(byte_pair_encoding(ranks).encode, allowed_special="all"), Counter(), TaskContext.get().partitionId()
        for batch in few_rows(batches):
            rows, where, starts, lengths, totals, nth = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encode(text), end_id], "<u4").tobytes()
                at = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append(ids[4 * at: 4 * (at + length)])
                    where.append(i)
                    starts.append(at)
                    lengths.append(length)
                    totals.append(len(ids) // 4)
                    nth.append(made[length])
                    made[length] += 1
                    at += length
            longs = [pa.array(x, pa.int64()) for x in (starts, lengths, totals)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(where, pa.int64())), *longs, pa.array(rows, pa.binary()),
                 pa.array(np.full(len(rows), part), pa.int64()), pa.array(nth, pa.int64())],
                names=["id", "start", "length", "doc_tokens", "ids", "part", "nth"])

    kinds = {"id": id_type, "ids": T.BinaryType()}
    names = ["id", "start", "length", "doc_tokens", "ids", "part", "nth"]
    return source.mapInArrow(cut, T.StructType([T.StructField(n, kinds.get(n, T.LongType())) for n in names]))


def numbered_sequences(pieces: DataFrame) -> DataFrame:
    """Write the pieces once and give each its ``sequence_id``; equal lengths have consecutive ids."""
    return with_global_position(saved(pieces, "sequences"), "part", "nth", "sequence_id", by="length")


def pack(docs: DataFrame, ranks_file: str, longest: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as sequences: sequence_id, length, ids, and the id and start they come from."""
    return numbered_sequences(binary_pieces(docs, ranks_file, longest, end_id, id_col, text_col))
