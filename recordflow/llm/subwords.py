"""SentencePiece encoding by backtracking, and decoding.

Gives the ids that merging adjacent pieces by score gives, without merging.
An Aho-Corasick automaton over the vocabulary lists the pieces that match at
every position.  The encoder takes the longest, and keeps it if merging its
text together with the previous piece's text leaves the two apart.
If not, it tries the next shorter match, and when none is left it marks the position
as failed in a bitfield and steps back.  No position fails twice, so the work
grows with the length of the text.

Pieces never reach across certain borders (a space after other characters, or
letters next to other characters), so texts are encoded in chunks between those borders, and
frequent chunks are remembered in a bounded cache.  Runs of spaces merge last
and have pieces of their own; they are merged directly.

Defined cases: a text that is null counts as empty and has only the end id.
Characters outside the vocabulary become their UTF-8 bytes' ids.
"""

from __future__ import annotations

import heapq
from functools import cache, lru_cache
from pathlib import Path

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_LETTER = r"\p{L}\p{M}"
_CHUNK = regex.compile(rf"{SPACE}*(?:[{_LETTER}]+|[^{_LETTER}{SPACE}]+)|{SPACE}+")
_MIXED = regex.compile(rf"[{_LETTER}][^{_LETTER}]|[^{_LETTER}][{_LETTER}]|[^{SPACE}]{SPACE}")
_CHUNKS_KEPT = 400_000
_PAIRS_KEPT = 600_000


class PieceCodec:
    """Encoder and decoder for a merge-type SentencePiece model given as the content of its file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        everything = range(sp.get_piece_size())
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in everything]
        self.text_of = [sp.id_to_piece(i) for i in everything]
        self.ids = {self.text_of[i]: i for i in everything if not special[i]}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(self.text_of[i][3:5], 16): i for i in everything if sp.is_byte(i)}
        self.end_id = sp.eos_id()
        words = [p for p in self.ids if p.strip(SPACE)]
        runs = [p for p in self.ids if len(p) > 1 and not p.strip(SPACE)]
        if len(self.bytes) != 256 or any(_MIXED.search(p.lstrip(SPACE)) for p in words) or (
                runs and max(self.scores[p] for p in runs) >= min(self.scores[p] for p in words)):
            raise ValueError("this model's pieces cross the borders at which texts are cut")
        self.alphabet = {p for p in self.ids if len(p) == 1}
        self.matches = ahocorasick.Automaton()
        self.words = {p: self.ids[p] for p in [*words, SPACE] if self.merge(p) == (self.ids[p],)}
        for piece, i in self.words.items():  # without pieces that merging never produces
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.chunks: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}
        self.merged_run = lru_cache(1024)(lambda n: self.merge(SPACE * n))

    def merge(self, text: str) -> tuple[int, ...]:
        """Ids from merging, best score first and leftmost among equals, until no neighbours form a piece."""
        parts: list[str | None] = list(text)
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                joined = parts[left] + parts[right]
                if joined in self.scores:
                    heapq.heappush(waiting, (-self.scores[joined], left, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            right = after[left]
            if parts[left] is None or right < 0 or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return tuple(self.ids[p] for p in parts if p is not None)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives these two pieces again; remembers the answer."""
        if len(self.pairs) >= _PAIRS_KEPT:
            self.pairs.clear()
        apart = self.merge(self.text_of[left] + self.text_of[right]) == (left, right)
        self.pairs[left << 32 | right] = apart
        return apart

    def _backtrack(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        whole = self.words.get(text)
        if whole is not None:
            return [whole]
        found: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, match in self.matches.iter(text):
            found[end - match[0] + 1].append(match)
        pairs, failed, at, end = self.pairs, 0, 0, len(text)
        ids: list[int] = []
        tried: list[int] = []  # for each piece so far, which of its position's matches it is
        last, options = -1, found[0]
        choice = len(options) - 1
        while True:
            while choice >= 0:
                length, piece = options[choice]
                if not (failed and failed >> (at + length) & 1):
                    apart = last < 0 or pairs.get(last << 32 | piece)
                    if apart or apart is None and self._stay_apart(last, piece):
                        break
                choice -= 1
            if choice >= 0:
                ids.append(piece)
                at += length
                if at == end:
                    return ids
                tried.append(choice)
                last, options = piece, found[at]
                choice = len(options) - 1
            else:
                failed |= 1 << at
                at -= len(self.text_of[ids.pop()])
                last, options, choice = ids[-1] if ids else -1, found[at], tried.pop() - 1

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        word = chunk.lstrip(SPACE)
        spaces = len(chunk) - len(word)
        if not word:
            return self.merged_run(spaces)
        ids: list[int] = []
        known = SPACE if spaces else ""
        if self.alphabet.issuperset(word):
            ids, known, word = self._backtrack(known + word), "", ""
        for char in word:
            if char in self.ids:
                known += char
                continue
            ids += self._backtrack(known) if known else []
            ids += [self.bytes[b] for b in char.encode()]
            known = ""
        ids += self._backtrack(known) if known else []
        if spaces > 1:
            alone = ids[0] == self.ids[SPACE]
            ids = [*self.merged_run(spaces - 1 + alone), *ids[alone:]]
        return tuple(ids)

    def _remembered(self, chunk: str) -> tuple[int, ...]:
        found = self.chunks.get(chunk)
        if found is None:
            found = self._encode_chunk(chunk)
            if len(chunk) <= 32:
                if len(self.chunks) >= _CHUNKS_KEPT:
                    self.chunks.clear()
                self.chunks[chunk] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        """The text's ids and the end id."""
        ids: list[int] = []
        remembered = self._remembered
        if text and (SPACE in text or "  " in text or text[0] == " " or text[-1] == " "):
            for chunk in _CHUNK.findall(SPACE + text.replace(" ", SPACE)):
                ids += remembered(chunk)
        elif text:  # every space stands alone between two words
            words = self.chunks
            for word in (SPACE + text.replace(" ", " " + SPACE)).split(" "):
                known = words.get(word)
                if known:
                    ids += known
                elif word[1:].isalpha():
                    ids += remembered(word)
                else:
                    for chunk in _CHUNK.findall(word):
                        ids += remembered(chunk)
        ids.append(self.end_id)
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@cache
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per process."""
    return PieceCodec(model)


def encode_pieces(text: Column, model_file: str) -> Column:
    """The ids of each text, closed by the end id, as array<int>."""
    model = Path(model_file).read_bytes()
    return F.pandas_udf(lambda texts: pd.Series([codec(model).encode(t) for t in texts]), "array<int>")(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each array of ids; null for null."""
    model = Path(model_file).read_bytes()
    return F.pandas_udf(
        lambda rows: pd.Series([None if r is None else codec(model).decode([int(i) for i in r]) for r in rows], dtype=object),
        "string")(ids)
