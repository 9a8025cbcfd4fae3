"""Language identification with error-correcting output codes.

Every language has a codeword. For each of its bits, a binary classifier over hashed character
n-grams predicts whether a text's language has that bit set. A text gets the language whose
codeword fits the predictions best: each bit's logistic loss counts by how reliable its classifier was on
validation texts. Since codewords differ in several bits, single wrong classifiers are outvoted. A text
whose two best codewords fit almost equally well is flagged as ambiguous.

The classifiers are naive Bayes models fitted on a bounded sample of labelled texts; the prediction reads
every text whole and looks at nothing but the text. Null texts and texts without a letter
are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.llm.batches import rows_of

UNKNOWN = "und"
_BUCKETS = 1 << 16
_SIZES = (1, 2, 3)
#: Characters of a text that are counted at a time.
_SLICE = 1 << 20
#: Whether a code point of the basic plane is a letter; the last entry stands for all beyond.
_IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)] + [True])


@dataclass
class LanguageModel:
    """Languages, their codewords (-1 or 1 per bit), and per bit the n-gram weights, offset and reliability."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """One row per language: every split of the languages in two if they are few, else 64 balanced random splits.

    With all splits of ``n`` languages, any two codewords differ in half of the bits or more.
    """
    if languages <= 7:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    rng = np.random.default_rng(7)
    half = np.where(np.arange(languages) % 2, 1, -1)
    return np.stack([rng.permutation(half) for _ in range(64)], 1)


def gram_counts(text: str) -> np.ndarray:
    """How many of a text's character n-grams fall into each hash bucket, letters in lower case and everything else as one blank.

    A text is read in slices, so memory does not grow with it beyond the text itself.
    """
    lowered, counts = text.lower(), np.zeros(_BUCKETS, np.int64)
    before, blank = np.zeros(0, np.uint32), np.array([32], np.uint32)
    after_letter = False
    for at in range(0, len(lowered), _SLICE):
        letters = np.frombuffer(lowered[at : at + _SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = _IS_LETTER[np.minimum(letters, len(_IS_LETTER) - 1)]
        kept = np.where(is_letter, letters, np.uint32(32))[is_letter | np.concatenate(([after_letter], is_letter[:-1]))]
        after_letter = bool(is_letter[-1])
        if len(kept):
            before = _count_grams(counts, before, kept if len(before) else np.concatenate((blank, kept)))
    if len(before):
        _count_grams(counts, before, blank)
    return counts


def _count_grams(counts: np.ndarray, before: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Add the n-grams that end in ``new`` to ``counts``; returns the characters that the next ones may start with."""
    run = np.concatenate((before, new))
    buckets, rolling = [], np.zeros(len(run), np.uint32)
    for size in _SIZES:
        rolling = rolling[: max(0, len(run) - size + 1)] * np.uint32(0x01000193) + run[size - 1 :] + np.uint32(1)
        ending = rolling[max(0, len(before) - size + 1) :]
        buckets.append(((ending ^ (ending >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(16))
    counts += np.bincount(np.concatenate(buckets), minlength=_BUCKETS)
    return run[1 - max(_SIZES) :]


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _margins(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Mean weight per n-gram and bit of each text."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for i, text in enumerate(texts):
        counts = gram_counts(text)
        at = np.flatnonzero(counts)
        margins[i] = counts[at] @ weights[at] / max(1, counts.sum())
    return margins


def fit(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``labelled``, from about ``per_language`` texts of each language.

    The sample is drawn by a hash of the text, so it does not depend on how rows are stored. A quarter of it
    is kept aside to measure each bit's reliability. Copies of a text count once for each language they are labelled with. Rows
    with a null text or language are left out; if none is left, the model has no languages and finds every text ``und``.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in usable.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((_BUCKETS, 1), np.float32), np.ones(1))
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, per_language / counts[lang])))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    # At most about per_language whole texts of each language, to count in one place.
    sample = usable.where(draw < share[F.col("lang")]).distinct().withColumn("aside", F.pmod(F.crc32(F.encode("text", "UTF-8")), F.lit(4)) == 0)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(languages), _BUCKETS))
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"], strict=True):
                totals[languages.index(lang)] += gram_counts(text)
        at = np.nonzero(totals)
        yield pd.DataFrame({"language": at[0], "bucket": at[1], "n": totals[at]})

    grams = sample.where("not aside").mapInPandas(count, "language int, bucket int, n double")
    counted = grams.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((len(languages), _BUCKETS))
    totals[counted["language"], counted["bucket"]] = counted["n"]
    frequencies = totals / np.maximum(1, totals.sum(1, keepdims=True))

    codes = codewords(len(languages))
    smooth = 1e-6
    sides = [np.stack([frequencies[codes[:, b] == side].mean(0) if (codes[:, b] == side).any() else np.full(_BUCKETS, 1 / _BUCKETS) for b in range(codes.shape[1])], 1) for side in (1, -1)]
    weights = np.log(sides[0] + smooth) - np.log(sides[1] + smooth)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                truth = codes[[languages.index(lang) for lang in frame["lang"]]]
                right = (_margins(list(frame["text"]), weights) * truth > 0).sum(0)
                yield pd.DataFrame({"bit": range(len(right)), "right": right, "seen": len(frame)})

    judged = sample.where("aside").mapInPandas(judge, "bit int, right long, seen long").groupBy("bit").sum("right", "seen").collect()
    accuracy = np.full(codes.shape[1], 0.75)
    for bit, right, seen in judged:
        accuracy[bit] = (right + 1) / (seen + 2)
    reliability = np.log(np.maximum(accuracy, 0.51) / (1 - np.maximum(accuracy, 0.51)))
    return LanguageModel(languages, codes, weights.astype(np.float32), reliability / reliability.sum())


def decode(margins: np.ndarray, model: LanguageModel, sharpness: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best codeword and its share of the fit among all, per row of ``margins``."""
    losses = np.logaddexp(0, -sharpness * margins[:, None, :] * model.codewords[None, :, :]) @ model.reliability
    fits = np.exp(-2 * (losses - losses.min(1, keepdims=True)))
    return losses.argmin(1), fits.max(1) / fits.sum(1)


def identify(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``, replacing columns of these names."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    schema = T.StructType(docs.select(*kept).schema.fields).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            margins, known = np.zeros((batch.num_rows, model.codewords.shape[1])), np.zeros(batch.num_rows, bool)
            for i, (text,) in enumerate(rows_of([batch.column("text")])):
                if model.languages and _has_letter(text):
                    margins[i], known[i] = _margins([text], model.weights)[0], True
            names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if known.any():
                best, fit = decode(margins, model)
                names, score = np.where(known, np.array(model.languages, object)[best], UNKNOWN), np.where(known, fit, 0.0)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(score < ambiguous_below)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*kept).mapInArrow(predict, schema)
