"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts.  For every sample, each distinct word draws
two gamma-distributed numbers and a uniform one from hashes of the word, the same in every
text.  With the word's weight they give a step that is at most the weight, and a score; the
word and step with the smallest score are the sample.  Samples of two texts are equal with a
probability equal to the texts' generalised Jaccard similarity, sum(min(w)) / sum(max(w)), so
the share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palate.llm.tables import WORD, bound_batches


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def weighted_words(text: Column) -> Column:
    """Array of ``word, weight`` with each word of a text once.  A text without words
    has the empty word, so that it has a fingerprint too."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    words = _let(found, lambda w: F.when(F.size(w) == 0, F.array(F.lit(""))).otherwise(F.sort_array(w)))

    def runs(w: Column) -> Column:
        lasts = F.filter(F.sequence(F.lit(1), F.size(w)), lambda i: F.get(w, i).isNull() | (F.get(w, i) != F.get(w, i - 1)))
        return _let(lasts, lambda ends: F.transform(
            ends,
            lambda end, i: F.struct(
                F.get(w, end - 1).alias("word"),
                (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias("weight"),
            ),
        ))

    return _let(words, runs)


# Distinct words that are scored at once, which bounds the memory for texts of any length.
CHUNK = 4096


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _uniform(drawn: np.ndarray, part: int) -> np.ndarray:
    """One of three numbers between 0 and 1 (both excluded) in 64-bit hashes."""
    return ((drawn >> np.uint64(21 * part) & np.uint64((1 << 21) - 1)) + 0.5) / (1 << 21)


def scores(words: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """Each word's score in each sample.  The weight only decides the step, so that equal
    scores mean the same word and step."""
    seeds = _mixed(np.arange(1, 2 * samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    one, two = (_mixed(words[:, None] ^ part) for part in (seeds[:samples], seeds[samples:]))
    gamma = -np.log(_uniform(one, 0) * _uniform(one, 1))
    log_gamma = np.log(-np.log(_uniform(one, 2) * _uniform(two, 0)))
    shift = _uniform(two, 1)
    step = np.floor(np.log(weights)[:, None] / gamma + shift)
    return log_gamma - gamma * (step - shift + 1)


def smallest_scores(words: np.ndarray, weights: np.ndarray, edges: np.ndarray, samples: int) -> np.ndarray:
    """The samples of texts whose words lie between ``edges``; every text has a word."""
    least = np.full((len(edges) - 1, samples), np.inf)
    for at in range(0, len(words), CHUNK):
        end = min(at + CHUNK, len(words))
        first, last = np.searchsorted(edges, at, "right") - 1, np.searchsorted(edges, end, "left")
        starts = np.maximum(edges[first:last], at) - at
        found = np.minimum.reduceat(scores(words[at:end], weights[at:end], samples), starts, axis=0)
        least[first:last] = np.minimum(least[first:last], found)
    return least


def _printed(terms: pa.ListArray, samples: int) -> pa.Array:
    """Fingerprints of texts, each given as its distinct words' hashes and weights."""
    if not len(terms):
        return pa.array([], pa.string())
    edges = terms.offsets.to_numpy().astype(np.int64)
    edges -= edges[0]
    flat = terms.flatten()
    words, weights = flat.field("word").to_numpy().view(np.uint64), flat.field("weight").to_numpy()
    # Single precision hides how processors differ in a logarithm's last digit.
    least = smallest_scores(words, weights, edges, samples).astype(np.float32).view(np.uint32)
    values = (_mixed(least.astype(np.uint64)) & np.uint64(0xFFFF)).tolist()
    totals = np.add.reduceat(weights, edges[:-1]).tolist()
    return pa.array([
        " ".join([str(total), *(f"{i:02x}{value:04x}" for i, value in enumerate(row))])
        for total, row in zip(totals, values)
    ])


def fingerprints(docs: DataFrame, keys: Sequence[str], texts: dict[str, str], samples: int = 64) -> DataFrame:
    """``keys`` and one fingerprint per entry of ``texts`` (its name: the text's column), for
    every row of ``docs``, repeated ones and those with null keys included.

    A fingerprint is the number of words and then the samples in order, apart by spaces:
    two hexadecimal digits for the sample's number and four for its value.  At most 256
    samples.  Equal texts have equal fingerprints, and texts with different numbers of words
    different ones; null is an empty text.
    """
    bound_batches(docs.sparkSession)

    def terms_of(text: str) -> Column:
        return F.transform(weighted_words(F.col(text)), lambda w: F.struct(
            F.xxhash64(w["word"]).alias("word"), w["weight"].cast("bigint").alias("weight")
        ))

    terms = docs.select(*keys, *[terms_of(text).alias(name) for name, text in texts.items()])
    fields = [terms.schema[key] for key in keys] + [T.StructField(name, T.StringType()) for name in texts]

    def sample(batches):
        for batch in batches:
            prints = [_printed(batch.column(name), samples) for name in texts]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), *prints], [*keys, *texts])

    return terms.mapInArrow(sample, T.StructType(fields))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of the texts of two fingerprints, 0 to 1."""
    left, right = (F.slice(F.split(f, " "), 2, 256) for f in (a, b))
    return F.size(F.array_intersect(left, right)) / F.size(left)
