"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics: how its
characters divide into letters, capitals, digits and symbols, and how often
words and lines repeat. A class is a normal distribution of such vectors. Its
covariance is drawn towards the pooled variances, which keeps it invertible
where a statistic hardly varies. A score is the difference of the two log
densities, computed from the Cholesky factors kept with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from melodex.llm.tokens import text_slices
from melodex.session import stored

STATISTICS = (
    "words", "word_length", "capitals", "digits", "marks", "symbols", "exclamations",
    "words_repeated", "neighbours_equal", "lines_repeated", "words_per_line",
)
# Class of each byte: 0 white space, 1 letters and parts of other characters, 2 capitals, 3 digits, 4 prose marks,
# 5 exclamation marks, 6 other symbols.
BYTE_CLASS = np.full(256, 6, dtype=np.int64)
for _class, _members in enumerate((b" \t\n\v\f\r", bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b".,;:'\"()-?", b"!")):
    BYTE_CLASS[list(_members)] = _class


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one text, all defined for an empty one."""
    data = text.encode()
    kinds = np.bincount(BYTE_CLASS, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=7)
    seen = max(1.0, kinds[1:].sum())
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    share = np.sqrt([
        kinds[2] / seen, kinds[3] / seen, kinds[4] / seen, kinds[6] / seen, kinds[5] / seen,
        1 - len(set(words)) / n, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
    ])
    return [np.log1p(len(words)), np.log1p(seen / n), *share.tolist(), np.log1p(len(words) / len(lines))]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, statistics) of every row; a NULL text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            values = pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), values], [id_col, "statistics"])

    source = docs.select(id_col, text_col)
    id_type = to_arrow_type(source.schema[0].dataType)
    return source.mapInArrow(compute, f"`{id_col}` {source.schema[0].dataType.simpleString()}, statistics array<double>")


@dataclass
class ClassDensity:
    """A normal density: its mean, the Cholesky factor of its covariance, and the log of the class share."""

    mean: np.ndarray
    factor: np.ndarray
    log_share: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        scaled = np.linalg.solve(self.factor, (x - self.mean).T)
        return self.log_share - np.log(np.diag(self.factor)).sum() - 0.5 * (scaled**2).sum(axis=0)


@dataclass
class QualityModel:
    """Densities of both classes; with one class alone every score is that class."""

    classes: dict[int, ClassDensity]
    softness: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; log-density differences are divided by ``softness``."""
        if len(self.classes) < 2:
            return np.full(len(x), float(next(iter(self.classes), 0)))
        difference = self.classes[1].log_density(x) - self.classes[0].log_density(x)
        return 1 / (1 + np.exp(-np.clip(difference / self.softness, -500, 500)))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1, softness: float = 4.0) -> QualityModel:
    """Fit both densities to rows of (statistics, label) with label 0 or 1.

    All rows count: Spark sums the statistics and their products per class,
    and two rows of sums reach the driver. Each covariance is mixed with the
    pooled variances in the proportion ``shrinkage``. Other labels are left out.
    """
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = (
        labelled.where(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, x)).alias("s"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p"))
        .collect()
    )
    total, moments = sum(r.n for r in sums), {}
    for r in sums:
        mean, square = np.array(r.s) / r.n, np.zeros((size, size))
        for (i, j), value in zip(pairs, r.p):
            square[i, j] = square[j, i] = value / r.n
        moments[r.label] = r.n, mean, square - np.outer(mean, mean)
    pooled = sum(n * np.diag(c) for n, _, c in moments.values()) / max(1, total) if moments else np.zeros(size)
    target = np.diag(np.maximum(pooled, 1e-6))
    return QualityModel(
        {
            label: ClassDensity(mean, np.linalg.cholesky((1 - shrinkage) * c + shrinkage * target), float(np.log(n / total)))
            for label, (n, mean, c) in moments.items()
        },
        softness,
    )


def score_quality(statistics: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, score) with the probability of label 1 for every row of statistics."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], [id_col, "score"])

    kind = statistics.schema[id_col].dataType.simpleString()
    return statistics.select(id_col, "statistics").mapInArrow(compute, f"`{id_col}` {kind}, score double")


def _held_out(id_col: str, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def _learnt(
    docs: DataFrame, labels: DataFrame, folds: int, id_col: str, text_col: str, label_col: str
) -> tuple[DataFrame, QualityModel]:
    """Statistics of all documents, and the model of those labelled outside the held-out fold."""
    statistics = stored(document_statistics(docs, id_col, text_col), "document_statistics")
    known = labels.select(id_col, F.col(label_col).alias("label")).where(~_held_out(id_col, folds))
    return statistics, fit_quality(statistics.join(known, id_col).select("statistics", "label"))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    folds: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Score every document, learning from labelled documents outside the held-out fold.

    Returns ``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on). A document is held out when the CRC-32 of its id as
    text is a multiple of ``folds``; its label is never used. Labels meet
    documents by id; NULL labels teach nothing. Without any usable label every score
    is 0, with one class only it is that class. A NULL text is scored as an empty one,
    repeated rows each get a row, and an empty table gives none.
    """
    statistics, model = _learnt(docs, labels, folds, id_col, text_col, label_col)
    return score_quality(statistics, model, id_col).select(
        id_col, _held_out(id_col, folds).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    folds: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """``docs`` without the rows that ``classify_quality`` scores below ``threshold``, each judged by its own text.

    The model is learnt first; texts are then scored and dropped where they
    are read, without a shuffle. Unless both classes have usable labels,
    nothing tells good texts from bad ones, and every row stays.
    """
    _, model = _learnt(docs, labels, folds, id_col, text_col, label_col)
    if len(model.classes) < 2:
        return docs
    text_at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = [text_statistics(text.as_py() or "") for text in batch.column(text_at)]
            if statistics:
                yield batch.filter(pa.array(model.scores(np.array(statistics)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
