"""Text quality classifier: logistic regression on hashed word n-grams.

Features of a text are the shares that its words, word pairs and triples of
word forms (lower, capitalised or upper case, number, mark, repeated word)
take among all of them, hashed into a fixed number of weights. The weights are
learned row by row with follow-the-regularised-leader updates, which keep most
of them at zero; a score is the sparse dot product of shares and weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.tables import read_table

TOKEN = re.compile(r"\w+|[^\w\s]+")
BITS = 18
LOWER, TITLE, UPPER, NUMBER, MIXED, REPEATED, MARKS = range(7)


class Forms(dict):
    """A token's hash, shifted left by 8, and its form; MARKS and up for punctuation."""

    def __missing__(self, token: str) -> int:
        code = zlib.crc32(token.encode())
        if not (token[0].isalnum() or token[0] == "_"):
            form = MARKS + code % (256 - MARKS)
        elif token.islower():
            form = LOWER
        elif token.isupper() and len(token) > 1:
            form = UPPER
        else:
            form = TITLE if token.istitle() else NUMBER if token.isdigit() else MIXED
        if len(self) >= 1_000_000:
            self.clear()
        self[token] = code << 8 | form
        return self[token]


def slots(text: str | None, forms: Forms) -> np.ndarray:
    """Weight positions of all n-grams of a text, repeats included; position 0 is the constant term."""
    codes = np.fromiter(map(forms.__getitem__, TOKEN.findall(text or "")), np.uint64)
    words, kinds = codes >> np.uint64(8), codes & np.uint64(255)
    kinds[1:][words[1:] == words[:-1]] = REPEATED
    odd, salt = np.uint64(0x9E3779B97F4A7C15), np.uint64(1 << 40)
    pairs = words[:-1] * np.uint64(0x100000001B3) + words[1:]
    triples = (kinds[:-2] << np.uint64(16)) + (kinds[1:-1] << np.uint64(8)) + kinds[2:] + salt
    mixed = np.concatenate([words, pairs, triples]) * odd
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64) | 1


def shares(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct positions with their shares, and the constant term with value 1."""
    found, counts = np.unique(positions, return_counts=True)
    return np.append(found, 0), np.append(counts / max(1, len(positions)), 1.0)


def learned(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8, alpha: float = 2.0, beta: float = 1.0,
            l1: float = 1e-4, l2: float = 1e-4) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader updates."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, value, label in rows:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    return weights(np.arange(1 << BITS)).astype(np.float32)


def score(text: str | None, weights: np.ndarray, forms: Forms) -> float:
    """Probability of label 1; that of the constant term for a text without words."""
    at = slots(text, forms)
    total = float(weights[0]) + (float(weights[at].mean(dtype=np.float64)) if len(at) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> np.ndarray:
    """Weights learned from labelled texts.

    At most ``sample`` labelled documents take part, those with the smallest
    hashes of their ids; that bounds the one task which learns. Rows whose id
    or label is null are left out. Without any row all scores are one half.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    # A row for each chosen id: the size of this side is bounded by `sample`.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def hashed(batches):
        forms = Forms()
        for batch in batches:
            for key, text, label in zip(*(batch.column(c) for c in ("id", "text", "label"))):
                at, value = shares(slots(text.as_py(), forms))
                yield pa.RecordBatch.from_pylist(
                    [{"id": key.as_py(), "label": label.as_py(), "at": at.astype("<i4").tobytes(), "value": value.astype("<f4").tobytes()}],
                    schema=features)

    def trained(batches):
        read = [(np.frombuffer(r["at"], "<i4"), np.frombuffer(r["value"], "<f4"), r["label"])
                for r in sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (zlib.crc32(b"%d" % r["id"]), r["id"], r["at"]))]
        yield pa.RecordBatch.from_pydict({"weights": [learned(read).tobytes()]}, schema=pa.schema([("weights", pa.binary())]))

    features = pa.schema([("id", pa.int64()), ("label", pa.int32()), ("at", pa.binary()), ("value", pa.binary())])
    found = (rows.select(F.col("id").cast("long").alias("id"), "text", "label")
             .mapInArrow(hashed, "id long, label int, at binary, value binary")
             .repartition(1).mapInArrow(trained, "weights binary").collect())
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros(1 << BITS, np.float32)


def scored(docs: DataFrame, weights: np.ndarray, text_col: str = "text", name: str = "score") -> DataFrame:
    """The same rows with the score of ``text_col``, from 0 to 1, as column ``name``.

    Null and empty texts get the score of the constant term. All other columns
    stay as they are; one called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forms = Forms()
        for texts in batches:
            yield pd.Series([score(t, shared.value, forms) for t in texts], dtype="float64")

    return docs.withColumn(name, scores(F.col(text_col)))


def held_out(id_col: str) -> Column:
    """Whether a row is kept from learning: a fifth of all ids, by checksum; never a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_table(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from labelled rows that aren't held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out("doc_id"))
    return scored(docs, fit(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
