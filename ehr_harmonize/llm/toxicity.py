"""Severity of toxic language, predicted by ordinal regression.

The model is a cumulative-link one: a single weight for each word, shared by all grades, and one
threshold between each grade and the next. ``P(grade > k) = sigmoid(score - threshold[k])``, and
the expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ehr_harmonize.llm import _text

# Words are runs of letters and digits (and all of non-ASCII), compared without case for A-Z.
_IN_WORD = _text.byte_table(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123))
                            + bytes(range(128, 256)))


def _distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different words of each text, and the row of each."""
    data, offsets = _text.utf8(column)
    starts, ends, counts = _text.spans(_IN_WORD[data], offsets)
    hashes = _text.range_hashes(_text.BYTE_CODES[_text.LOWER[data]], starts, ends)
    return hashes, np.repeat(np.arange(len(counts)), counts)


@dataclass(frozen=True)
class SeverityModel:
    """Hashes of the words that matter (sorted), their weights, and the grades' thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score the probabilities of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(self.thresholds[None, :] - scores[:, None]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The sum of the weights of the different known words in each text."""
        out = np.zeros(len(texts))
        if len(self.words):
            hashes, rows = _distinct_words(texts)
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            pairs = np.unique(rows[known] * len(self.words) + at[known])
            np.add.at(out, pairs // len(self.words), self.weights[pairs % len(self.words)])
        return out


def _sample_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in _text.pieces(batches, "text"):
        hashes, rows = _distinct_words(piece.column("text"))
        cuts = np.searchsorted(rows, np.arange(piece.num_rows + 1))
        words = [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([piece.column("grade"), pa.array(words, pa.binary())],
                                         names=["grade", "words"])


def fit(documents: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text",
        grade: str = "grade", sample_size: int = 10_000, min_texts: int = 5,
        min_evidence: float = 5.0, decay: float = 0.1, steps: int = 1500) -> SeverityModel:
    """Fit the model to graded documents (grades 0, 1, 2, ...; NULL keys and grades are left out).

    At most ``sample_size`` graded documents are used, those with the smallest hash of the key,
    so what the driver and the join hold is bounded. Words count if at least ``min_texts`` of these texts hold
    them and their link with the grade is ``min_evidence`` standard errors from chance. Texts that
    share their three smallest word hashes are near copies and share one text's say. Where all grades
    are 0 or 1, those of 1 that hold more telling words than the median become 2, so that severity
    has steps to tell apart. Without any graded document every text gets the grade 0.
    """
    chosen = (grades.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade"))
              .dropna().orderBy(F.xxhash64("key"), "key", "grade").limit(sample_size)
              .groupBy("key").agg(F.max("grade").alias("grade")))
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "key").select("grade", "text")
            .mapInArrow(_sample_words, "grade int, words binary").limit(2 * sample_size).collect())
    if not rows:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 30.0))
    order = sorted(rows, key=lambda r: (r.words, r.grade))
    y = np.array([r.grade for r in order])
    parts = [np.frombuffer(r.words, np.uint64) for r in order]
    _, group, size = np.unique([p[:3].tobytes() for p in parts], return_inverse=True,
                               return_counts=True)
    say = 1 / size[group]
    text_of = np.repeat(np.arange(len(y)), [len(p) for p in parts])
    words, word_of = np.unique(np.concatenate(parts), return_inverse=True)

    mean = np.average(y, weights=say)
    spread = np.average((y - mean) ** 2, weights=say)
    held = np.bincount(word_of, say[text_of], len(words))
    link = np.bincount(word_of, (say * (y - mean))[text_of], len(words))
    strength = np.abs(link) / np.sqrt(np.maximum(held * spread, 1e-12))
    useful = (held >= min_texts) & (strength >= min_evidence)
    kept = useful[word_of]
    if y.max() == 1:
        telling = np.bincount(text_of, kept & (link[word_of] > 0), len(y))
        y = y + ((y == 1) & (telling > np.median(telling[y == 1])))
    text_of, word_of = text_of[kept], (np.cumsum(useful) - 1)[word_of[kept]]

    top = int(max(y.max(), 1))
    weights = np.zeros(int(useful.sum()))
    over = np.array([np.average(y > k, weights=say) for k in range(top)])
    over = np.clip(over, 1e-4, 1 - 1e-4)
    thresholds = np.log((1 - over) / over)
    for _ in range(steps):
        score = np.bincount(text_of, weights[word_of], len(y))
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30)))
        # P(grade = y) is the difference of two neighbouring probabilities, 1 and 0 at the ends.
        padded = np.column_stack([np.ones(len(y)), above, np.zeros(len(y))])
        slope = padded * (1 - padded)
        at = np.arange(len(y))
        chance = np.maximum(padded[at, y] - padded[at, y + 1], 1e-9)
        pull = say * (slope[at, y] - slope[at, y + 1]) / chance
        push = np.zeros((len(y), top + 2))
        push[at, y] -= say * slope[at, y] / chance
        push[at, y + 1] += say * slope[at, y + 1] / chance
        # Steps are scaled by each parameter's curvature; a tenth, since a text has several words.
        bend = say * (slope[at, y] + slope[at, y + 1])
        weights = weights + 0.1 * (np.bincount(word_of, pull[text_of], len(weights)) - decay * weights) \
            / (np.bincount(word_of, bend[text_of], len(weights)) + decay)
        step = 0.1 * push.sum(0)[1:-1] / (say @ slope[:, 1:-1] + decay)
        thresholds = np.sort(thresholds + np.clip(step, -0.5, 0.5))
    return SeverityModel(words[useful], weights, thresholds)


@_text.plain_names
def grade_severity(documents: DataFrame, model: SeverityModel, text: str = "text",
                   reject_above: float = 0.5) -> DataFrame:
    """Add ``severity`` (the expected grade), ``p_toxic`` (of a grade above 0) and ``toxic``.

    ``toxic`` says whether ``p_toxic`` exceeds ``reject_above``. A NULL or empty text has no words
    and gets the base rate. Columns that have the new names are replaced.
    """
    kept = documents.drop("severity", "p_toxic", "toxic")
    field = next(f.name for f in kept.schema if f.name.lower() == text.lower())
    schema = T.StructType([*kept.schema.fields, T.StructField("severity", T.DoubleType()),
                           T.StructField("p_toxic", T.DoubleType()),
                           T.StructField("toxic", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _text.pieces(batches, field):
            above = model.above(model.scores(piece.column(field)))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(above.sum(1)), pa.array(above[:, 0]),
                 pa.array(above[:, 0] > reject_above)], names=schema.names)

    return kept.mapInArrow(run, schema)
