"""Language identification with averaged hashed subword embeddings.

A text is lower-cased, its ASCII non-letters become spaces, and its runs of 3
and 4 bytes (spaces mark word ends) are hashed into buckets.  Each bucket has
an embedding; the text's vector is the average over all its subwords, and a
linear softmax turns it into language probabilities.  Both layers are trained
together by stochastic gradient descent in numpy.

Training uses a bounded sample: about ``per_language`` documents of each of
the ``max_languages`` most frequent labels, chosen by a hash of the id.  Whole
texts are counted into buckets on the executors, so the driver only receives
bucket counts.  A fifth of the sample is set aside to calibrate: it fits the
temperature of the softmax and the rejection threshold, below which at most
``reject_share`` of those documents fall (and never above one half).

Prediction folds embedding and output layer into one score per bucket and
language, so it needs one table lookup per subword.

Defined cases: a text that is null or has no letter is ``und`` with score 0
and rejected.  Without any labelled document every text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
_AT_ONCE = 1 << 20
_SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_RESULT = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Scores per bucket and language, with temperature and rejection threshold already fitted."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    threshold: float


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of the text, in bounded pieces."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_SPACED) + b"   ", np.uint8)
    for at in range(0, len(data) - 3, _AT_ONCE):
        b = data[at: at + _AT_ONCE + 3].astype(np.uint32)
        three = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16
        four = three | b[3:] << 24
        for grams, salt in ((three, 0x9E3779B1), (four, 0x85EBCA6B)):
            yield (grams * np.uint32(salt)) >> np.uint32(17)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _bucket_shares(texts: pa.Array) -> pa.Array:
    rows = []
    for text in (value.as_py() for value in texts):
        counts = sum(np.bincount(part, minlength=BUCKETS) for part in subword_buckets(text))
        used = np.flatnonzero(counts)
        rows.append((used.astype(np.uint16).tobytes(), (counts[used] / counts.sum()).astype(np.float32).tobytes()))
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["buckets", "shares"])


def training_sample(docs: DataFrame, per_language: int, max_languages: int,
                    id_col: str, text_col: str, lang_col: str) -> list:
    """Rows of (language, buckets, shares) for a bounded, repeatable sample of labelled documents.

    The last two are packed arrays of 16-bit bucket numbers and 32-bit floats, which keeps the driver's copy small.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    counts = labelled.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).limit(max_languages).collect()
    if not counts:
        return []
    slots = 1 << 30
    chosen = F.lit(False)
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(slots))
    for row in counts:
        chosen = chosen | ((F.col(lang_col) == row[0]) & (place < F.lit(int(slots * min(1, per_language / row[1])))))
    shares = F.arrow_udf(_bucket_shares, "buckets binary, shares binary")
    return (
        labelled.where(chosen & F.col(text_col).rlike(r"\p{L}"))
        .select(F.col(lang_col).alias("lang"), shares(F.col(text_col)).alias("x"))
        .select("lang", "x.*").limit(2 * per_language * len(counts)).collect()
    )


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(rows: list, width: int = 16, epochs: int = 12, batch: int = 32, rate: float = 20.0,
        reject_share: float = 0.001, seed: int = 0) -> LanguageModel:
    """Train on (language, buckets, shares) rows."""
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    label = np.array([languages.index(r[0]) for r in rows])
    order = np.lexsort((rng.random(len(rows)), label))
    held = order[::5] if len(rows) >= 5 * len(languages) else order
    train = np.setdiff1d(order, held) if len(held) < len(order) else order

    def dense(part: np.ndarray) -> np.ndarray:
        x = np.zeros((len(part), BUCKETS), np.float32)
        for row, i in zip(x, part):
            row[np.frombuffer(rows[i][1], np.uint16)] = np.frombuffer(rows[i][2], np.float32)
        return x

    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    out = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            x = dense(part)
            mean = x @ embed
            error = _softmax(mean @ out + bias)
            error[np.arange(len(part)), label[part]] -= 1
            error /= len(part)
            back = error @ out.T
            out -= 0.1 * step * mean.T @ error
            bias -= 0.01 * step * error.sum(axis=0)
            embed -= step * x.T @ back
    scores = embed @ out

    logits = np.concatenate([dense(part) @ scores + bias for part in np.array_split(held, len(held) // 64 + 1)])
    truth = label[held]

    def loss(heat: float) -> float:
        return -np.log(_softmax(logits / heat)[np.arange(len(held)), truth] + 1e-12).mean()

    heat = min(np.geomspace(0.1, 10, 41), key=loss)
    threshold = min(0.5, float(np.quantile(_softmax(logits / heat).max(axis=1), reject_share)))
    return LanguageModel(languages, (scores / heat).astype(np.float32), bias / heat, threshold)


def train(docs: DataFrame, per_language: int = 1000, max_languages: int = 200,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on a bounded sample of the labelled documents."""
    return fit(training_sample(docs, per_language, max_languages, id_col, text_col, lang_col))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred, score (probability of that language) and rejected, from the whole text."""

    @F.arrow_udf(_RESULT)
    def classify(texts: pa.Array) -> pa.Array:
        found = []
        for t in (value.as_py() for value in texts):
            if not model.languages or not has_letter(t):
                found.append((UNKNOWN, 0.0, True))
                continue
            total, n = np.zeros(len(model.languages)), 0
            for part in subword_buckets(t):
                total += model.scores.take(part, axis=0).sum(axis=0)
                n += len(part)
            p = _softmax((total / n + model.bias)[None])[0]
            best = int(p.argmax())
            found.append((model.languages[best], float(p[best]), bool(p[best] < model.threshold)))
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return classify(text)
