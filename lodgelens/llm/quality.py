"""Score documents for quality from statistics of their text.

Random Fourier features of about twenty document statistics approximate a
Gaussian kernel, so a linear model over them can draw curved boundaries.  Its
ridge weights solve normal equations that every partition sums for its own
rows, so fitting cost does not depend on where the labelled rows lie.  An
isotonic (never falling) curve, fitted on labelled rows the weights have not
seen, turns raw scores into the share of good documents at that score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import fold, read_table, stored, text_bytes, with_workers

THRESHOLD = 0.3
FEATURES = 256
RIDGE = 1e-2
KERNEL_WIDTH = 3.0
CURVE_BINS = 512
SUM_PARTITIONS = 16
CALIBRATION_FOLD = 1

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
          "stop": b".,;:?", "loud": b"!", "symbol": b"#$%&*+/<=>@\\^_`{|}~[]", "quote": b"\"'()-"}
_TABLE = {name: bytes(sorted(set(range(256)) - set(members))) for name, members in _KINDS.items()}
STATISTICS = 19


def statistics(text: bytes | None) -> list[float]:
    """Length, character mix, word lengths and repetition of one UTF-8 text; zeros if it is empty."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    n, size = len(words), len(text)
    kinds = [len(text.translate(None, _TABLE[name])) / size for name in _KINDS]
    counts = Counter(words)
    pairs = sum(a == b for a, b in zip(words, words[1:]))
    lengths = np.fromiter(map(len, words), np.int64, n)
    tails = Counter(w[-1] for w in words)
    marked = sum(c for b, c in tails.items() if b in _KINDS["symbol"] or b in _KINDS["loud"])
    lines = [line for line in text.split(b"\n") if line.strip()]
    by_line = Counter(lines)
    return [np.log1p(n), *kinds, lengths.mean(), lengths.std(), min(lengths.max(), 100) / 10,
            len(counts) / n, len(counts) / n ** 0.8, counts.most_common(1)[0][1] / n, pairs / n, marked / n,
            np.log1p(n / len(lines)), 1 - len(by_line) / len(lines),
            sum(len(k) * (c - 1) for k, c in by_line.items()) / size]


@dataclass
class QualityModel:
    """Fitted parameters: standardisation, random features, weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(z), 1)), z / 8, waves])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.curve_x, self.curve_y)


def isotonic(x: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Never-falling share of good rows over x, by pooling neighbours that fall (each pool's mean x)."""
    pools: list[list[float]] = []
    for xi, g, t in zip(x, good, total):
        pools.append([xi * t, g, t])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, stats)`` per input row."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t) for t in text_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "stats"])

    rows = with_workers(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {id_type}, stats array<double>")


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel | None:
    """Fit on ``(stats, good, part)``; rows with ``part`` true calibrate, the others set the weights.

    Returns None without any row to fit on.
    """
    moments = labelled.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(
        F.avg("x"), F.stddev_pop("x")).orderBy("i").collect()  # one row per statistic
    if not moments:
        return None
    draw = np.random.default_rng(seed)
    mean, spread = (np.array([row[i] for row in moments]) for i in (1, 2))
    width = len(mean)
    model = QualityModel(mean, np.maximum(spread, 1e-6), draw.normal(0, 1 / KERNEL_WIDTH, (width, FEATURES)),
                         draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(1 + width + FEATURES), np.zeros(1), np.zeros(1))
    size = len(model.weights)

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(np.stack(batch["stats"]))
            total += x.T @ np.column_stack([x, batch["good"].to_numpy(float)])
        yield pd.DataFrame({"sums": [total.ravel()]})

    # A fixed number of partial sums reaches the driver, whatever the number of rows.
    parts = (labelled.filter(~F.col("part")).select("stats", "good").repartition(SUM_PARTITIONS)
             .mapInPandas(normal_equations, "sums array<double>").collect())
    sums = np.sum([np.array(row[0]) for row in parts], axis=0).reshape(size, size + 1)
    rows = max(sums[0, 0], 1)
    model.weights = np.linalg.solve(sums[:, :size] / rows + RIDGE / size * np.eye(size), sums[:, size] / rows)

    @F.pandas_udf("int")
    def place(stats: pd.Series) -> pd.Series:
        raw = model.raw(np.stack(stats)) if len(stats) else np.empty(0)
        return pd.Series(np.clip((raw + 0.5) / 2 * CURVE_BINS, 0, CURVE_BINS - 1).astype(int))

    bins = (labelled.filter("part").select(place("stats").alias("bin"), "good").groupBy("bin")
            .agg(F.sum("good"), F.count("good")).orderBy("bin").collect())
    if not bins:
        bins = [(0, 0, 1), (CURVE_BINS - 1, 1, 1)]
    x, good, total = (np.array(c, float) for c in zip(*bins))
    x, y = isotonic((x + 0.5) / CURVE_BINS * 2 - 0.5, good, total)
    # The ends keep the curve rising a little, so that unequal raw scores stay unequal.
    model.curve_x = np.concatenate([[min(x[0], -0.5) - 1], x, [max(x[-1], 1.5) + 1]])
    model.curve_y = np.concatenate([[y[0] * 0.9], y, [y[-1] + (1 - y[-1]) * 0.1]])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """Score every document between 0 and 1; higher means label 1 is likelier.

    Learns from labelled documents whose id is not in the held-out fold
    (CRC-32 of the id as text, modulo 5, is 0).  Only the text enters a
    score.  Returns per input row ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` up).  NULL and empty texts are scored
    too, as texts without words.  Labels other than 0 and 1 are ignored,
    repeated ones are averaged and rounded up.  Without usable labels every
    score is 0.5.
    """
    stats = stored(document_statistics(docs, doc_id, text))
    marks = (labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id"))
             .agg((F.avg(label) >= 0.5).cast("int").alias("good")))
    labelled = (stats.filter(fold("doc_id") != 0).join(marks, "doc_id")
                .select("stats", "good", (fold("doc_id") == CALIBRATION_FOLD).alias("part")))
    model = fit(stored(labelled))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values)) if len(values) else np.empty(0))

    scored = stats.withColumn("score", score("stats") if model else F.lit(0.5))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
