"""Finding credentials in texts.

A pattern proposes candidates: long runs of key characters that hold a digit, and
values assigned to names such as ``password``.  A random forest then removes false
positives, from each candidate's length, character transitions and dictionary
coverage, its document's path and the words around it.

The forest is trained on labelled findings.  Where nobody labelled any,
``seed_label`` labels the clear cases: provider formats and random values assigned
to a credential's name on one side; numbers, addresses, checksums, words and
placeholders on the other.  The forest decides the rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.forest import Forest, fit_forest
from palate.llm.tables import bound_batches, read_table, saved

SECRET_NAMES = ("token", "secret", "password", "passwd", "pwd", "key", "auth", "bearer", "credential")
HARMLESS_NAMES = ("sha", "md5", "hash", "commit", "checksum", "digest", "uuid", "revision", "example", "sample")
PLACEHOLDERS = ("example", "changeme", "placeholder", "your", "xxxx", "dummy", "redacted")
TEST_PATHS = ("test", "example", "sample", "fixture", "mock", "docs")
# Prefixes of access keys that public services document.
PROVIDER = re.compile(r"(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|rk_live_|AIza|npm_|hf_)")
# A credential's name up to its value; the name may go on, as in KEY_ID.
NAME = r"(?i:token|secret|passw(?:or)?d|pwd|key|auth)(?:s|Id|[_-][A-Za-z0-9_-]{0,32})?[\"']?[ \t]*[:=]"
# An '&' ends a value only before the next parameter of a URL.
VALUE = re.compile(NAME + r"[ \t]*[\"']?(?P<value>(?:[^\s\"'<>,;&]|&(?![\w.-]{1,64}=)){8,})")
# An '=' belongs to a run only as padding at its end.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
# A linear-time test that every text with a candidate passes.
SUSPECT = r"[A-Za-z0-9+/_-]{8}[0-9]|[0-9][A-Za-z0-9+/_-]{8}|" + NAME
WORDS = re.compile(r"[^\W\d_]+")
MARK = "[secret removed]"
THRESHOLD = 0.5


def candidates(text: str | None) -> Iterator[tuple[int, int]]:
    """Start and end of every candidate, in order and apart from each other."""
    text = text or ""
    values = [found.span("value") for found in VALUE.finditer(text)]
    at = 0
    for found in RUN.finditer(text):
        start, end = found.span()
        while at < len(values) and values[at][1] <= start:
            yield values[at]
            at += 1
        if (at == len(values) or end <= values[at][0]) and any(c.isdigit() for c in found[0]):
            yield start, end
    yield from values[at:]


def suspects(texts: pa.Array) -> list[str | None]:
    """The texts that may hold candidates, None in place of the others."""
    return pc.if_else(pc.match_substring_regex(texts, SUSPECT), texts, None).to_pylist()


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _coverage(value: str, dictionary: frozenset[str]) -> float:
    """Share of characters inside dictionary words, longest first from the left."""
    lowered, at, covered = value.lower(), 0, 0
    while at < len(lowered):
        step = next((n for n in range(min(12, len(lowered) - at), 2, -1) if lowered[at : at + n] in dictionary), 0)
        covered += step
        at += step or 1
    return covered / len(value)


def describe(text: str, start: int, end: int, path: str | None, dictionary: frozenset[str]) -> list[float]:
    """The forest's features of one candidate."""
    value = text[start:end]
    kinds = [_kind(c) for c in value]
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    before, after = text[max(0, start - 40) : start].lower(), text[end : end + 40].lower()
    near = set(WORDS.findall(before)[-3:] + WORDS.findall(after)[:2])
    place = (path or "").lower()
    return [
        math.log(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        entropy,
        kinds.count(2) / len(value),
        kinds.count(3) / len(value),
        float(all(c in "0123456789abcdefABCDEF" for c in value)),
        _coverage(value, dictionary),
        float(any(name in word for word in near for name in SECRET_NAMES)),
        float(any(name in word for word in near for name in HARMLESS_NAMES)),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(before[-1:] in ("\"", "'")),
        float(any(name in place for name in TEST_PATHS)),
        float(any(name in value.lower() for name in PLACEHOLDERS)),
        float(bool(PROVIDER.match(value))),
    ]


FEATURES = 14


def seed_label(features: list[float]) -> int | None:
    """1 for a clear secret, 0 for a clear false positive, None where in doubt."""
    size, _, entropy, digits, marks, hexadecimal, covered, named, harmless, assigned, _, _, placeholder, provider = features
    if placeholder or covered > 0.6 or digits + marks == 1 or entropy < 2.5:
        return 0
    if provider or (named and assigned and not harmless and digits and size >= math.log(16)):
        return 1
    return 0 if harmless or not (named or assigned) and (hexadecimal or marks > 0.1) else None


@dataclass(frozen=True)
class SecretModel:
    forest: Forest
    dictionary: frozenset[str]

    def find(self, text: str | None, path: str | None) -> list[tuple[int, int, float]]:
        """Start, end and score of every secret in a text."""
        spans = list(candidates(text))
        if not spans:
            return []
        scores = self.forest.predict(np.array([describe(text, a, b, path, self.dictionary) for a, b in spans]))
        return [(a, b, float(s)) for (a, b), s in zip(spans, scores) if s >= THRESHOLD]


def frequent_words(docs: DataFrame, size: int = 5000) -> frozenset[str]:
    """The ``size`` most frequent words of three to twelve letters over all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word").between(3, 12)).groupBy("word").count()
    return frozenset(r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(size).collect())


def fit_secret_model(findings: DataFrame, dictionary: frozenset[str], sample: int = 10_000) -> SecretModel:
    """Train on ``findings`` (features, is_secret 0 or 1), at most ``sample`` of each label,
    drawn by a hash of the features."""
    parts = [
        findings.where(F.col("is_secret") == label).orderBy(F.xxhash64("features"), "features").limit(sample).toPandas()
        for label in (0, 1)
    ]
    rows = np.array([f for p in parts for f in p["features"]]).reshape(-1, FEATURES)
    labels = np.array([y for p in parts for y in p["is_secret"]], dtype=np.int64)
    return SecretModel(fit_forest(rows, labels), dictionary)


def seed_findings(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """``features, is_secret`` of every clear candidate in ``docs`` (text, source)."""

    def label(batches):
        for batch in batches:
            features, labels = [], []
            for text, path in zip(suspects(batch.column("text")), batch.column("source").to_pylist()):
                for start, end in candidates(text):
                    found = describe(text, start, end, path, dictionary)
                    if (known := seed_label(found)) is not None:
                        features.append(found)
                        labels.append(known)
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.float64())), pa.array(labels, pa.int32())], ["features", "is_secret"]
            )

    return docs.select("text", "source").mapInArrow(label, "features array<double>, is_secret int")


def fit_from_corpus(docs: DataFrame) -> SecretModel:
    """A model from the clear cases of ``docs`` itself."""
    bound_batches(docs.sparkSession)
    dictionary = frequent_words(docs)
    return fit_secret_model(saved(seed_findings(docs, dictionary), "findings"), dictionary)


def find_secrets(text: Column, path: Column, model: SecretModel, spark: SparkSession) -> Column:
    """Array of ``start, length, score`` of a text's secrets, in code points from 0."""
    shared = spark.sparkContext.broadcast(model)  # fixed by the numbers of trees and words

    @F.arrow_udf("array<struct<start: long, length: long, score: double>>")
    def find(texts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [
            [{"start": a, "length": b - a, "score": s} for a, b, s in shared.value.find(t, p)]
            for t, p in zip(suspects(texts), paths.to_pylist())
        ]
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])
        return pa.array(found, pa.list_(kind))

    return find(text, path)


def redact(text: Column, path: Column, model: SecretModel, spark: SparkSession) -> Column:
    """The text with every secret replaced by ``MARK``; null stays null."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def clean(texts: pa.Array, paths: pa.Array) -> pa.Array:
        cleaned = []
        for t, suspect, p in zip(texts.to_pylist(), suspects(texts), paths.to_pylist()):
            at, parts = 0, []
            for start, end, _ in shared.value.find(suspect, p):
                parts += [t[at:start], MARK]
                at = end
            cleaned.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(cleaned, pa.string())

    return clean(text, path)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every secret in the documents: its place, its score and a digest of its value."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    model = fit_from_corpus(docs)
    found = docs.withColumn("found", find_secrets(F.col("text"), F.col("source"), model, spark))
    return found.select("doc_id", "text", F.explode("found").alias("hit")).select(
        "doc_id",
        "hit.start",
        "hit.length",
        "hit.score",
        F.sha2(F.substring("text", F.col("hit.start") + 1, F.col("hit.length")), 256).alias("value_sha256"),
    )
