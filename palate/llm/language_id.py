"""Language identification.

Sparse multinomial logistic regression over TF-IDF weights of character 1- to
3-grams, fitted with the follow-the-regularised-leader update under elastic-net
penalties, then calibrated by one temperature.

* Document frequencies cover every labelled document; the weights are fitted on
  a bounded sample of them (``sample_docs``, shared evenly by the languages).
* N-grams are hashed into a fixed number of buckets, so that the model has the
  same size for every corpus.
* A text that is null or holds no letter is ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.tables import bound_batches, read_table

BUCKETS = 1 << 16
UNDETERMINED = "und"
CHUNK = 1 << 20
SPACE = 32


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


_LETTERS: list[np.ndarray] = []


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Count per bucket of the 1-, 2- and 3-grams of the lower-cased text, with each
    run of other characters than letters as one space; None if it has no letter."""
    if not text:
        return None
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    counts = np.zeros(BUCKETS, dtype=np.int64)
    carried = np.array([SPACE], dtype=np.uint32)
    found = False
    for at in range(0, len(text), CHUNK):
        piece = text[at : at + CHUNK].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(piece, dtype=np.uint32)
        letters = _LETTERS[0][codes]
        found = found or bool(letters.any())
        codes = np.concatenate([carried, np.where(letters, codes, np.uint32(SPACE))])
        keep = np.ones(len(codes), dtype=bool)
        keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
        codes = codes[keep]
        one = codes * np.uint32(2654435761)
        two = (one[:-1] ^ (codes[1:] + np.uint32(0x9E37))) * np.uint32(2246822519)
        three = (two[:-1] ^ (codes[2:] + np.uint32(0x79B9))) * np.uint32(3266489917)
        for grams in (one, two, three):
            counts += np.bincount(grams >> np.uint32(16), minlength=BUCKETS)
        carried = codes[-1:]
    return counts if found else None


def _features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of the unit-length TF-IDF vector."""
    index = np.flatnonzero(counts)
    values = (1 + np.log(counts[index])) * idf[index]
    return index, values / (np.linalg.norm(values) or 1.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        index, values = _features(counts, self.idf)
        p = _softmax(values @ self.weights[index] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Texts per bucket and the number of texts with letters, over all of ``texts``."""

    def count(batches):
        seen, total = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts = ngram_counts(text)
                if counts is not None:
                    seen += counts > 0
                    total += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, BUCKETS)), pa.array(np.append(seen[used], total))], ["bucket", "docs"]
        )

    table = texts.mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    found = table.toPandas()
    dense = np.zeros(BUCKETS + 1, dtype=np.int64)
    dense[found["bucket"].to_numpy()] = found["docs"].to_numpy()
    return dense[:BUCKETS], int(dense[BUCKETS])


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    epochs: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights after per-coordinate FTRL-proximal steps, one row at a time."""
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))

    def weights(zs, ns):
        return -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index, values = rows[i]
            zs, ns = z[index], n[index]
            w = weights(zs, ns)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            grown = ns + gradient**2
            z[index] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[index] = grown
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss on rows kept out of the fit."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.02, 20, 150)
    rows = np.arange(len(labels))
    losses = [-np.log(_softmax(logits / t)[rows, labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def fit_language_model(labelled: DataFrame, sample_docs: int = 6000) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang).  Rows without a language are ignored.

    ``sample_docs`` bounds the rows whose n-grams reach the driver; each language
    gets an equal share, drawn by a hash of doc_id.  No labelled text gives a
    model that answers ``und``.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    docs, total = document_frequencies(labelled.select("text"))
    idf = np.log((1 + total) / (1 + docs)) + 1
    if not total:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    share = max(1, sample_docs // len(sizes))
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, share / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def features(batches):
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            langs, indexes, values = [], [], []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                counts = ngram_counts(text)
                if counts is not None:
                    index, value = _features(counts, idf)
                    langs.append(lang)
                    indexes.append(index.astype(np.int32))
                    values.append(value.astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(indexes, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                ["lang", "buckets", "weights"],
            )

    sample = (
        labelled.where(draw < chance[F.col("lang")])
        .mapInArrow(features, "lang string, buckets array<int>, weights array<float>")
        .limit(2 * sample_docs + len(sizes))
        .toArrow()
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    number = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([number[lang] for lang in sample["lang"].to_pylist()])
    rows = [
        (b.values.to_numpy(), w.values.to_numpy().astype(np.float64))
        for b, w in zip(sample["buckets"], sample["weights"])
    ]
    held = np.arange(len(rows)) % 5 == 4
    fitted = np.flatnonzero(~held)
    weights = fit_ftrl([rows[i] for i in fitted], labels[fitted], len(languages))
    kept_out = np.flatnonzero(held)
    logits = np.array([rows[i][1] @ weights[rows[i][0]] for i in kept_out]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights.astype(np.float32), fit_temperature(logits, labels[kept_out]))


def identify(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of the predicted language (``lang``) and its probability (``score``)."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # fixed by BUCKETS and the languages

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"],
        )

    return predict(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of ids, by CRC-32."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, from a model that never sees a held-out one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", identify(F.col("text"), model, spark).alias("found"))
    return found.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )
