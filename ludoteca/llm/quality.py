"""Document quality learned from labels with averaged subword vectors.

Every word and every character n-gram of a text has a learned vector (picked by a hash); a text
is the average of its vectors, and a softmax over it gives the chance of each label. The model is
trained with stochastic gradient descent on a bounded sample of labelled documents. For scoring,
each vector's part in the outcome is worked out once, so a whole text costs one look-up per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ludoteca.llm import wordhash

#: Bits of the hash that picks a vector, for words and for each n-gram length.
BITS = 15
GRAM_LENGTHS = (3, 5)
DIMENSIONS = 8
#: Bytes scored at once.
PART_BYTES = 1 << 20

_GRAM_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, max(GRAM_LENGTHS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Two vectors more: one for each word that repeats the word before it, one that is in every text.
_AGAIN = (1 + len(GRAM_LENGTHS)) * (1 << BITS)
_ALWAYS = _AGAIN + 1


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """Vector number of the n-gram that starts at each byte."""
    mixed = np.zeros(max(len(data) - length + 1, 0), np.uint32)
    for k in range(length):
        mixed += _GRAM_FACTORS[k] * data[k : k + len(mixed)]
        mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the vectors that a text averages, and the weight of each."""
    data, offsets = wordhash.text_bytes(pa.array([text]))
    words = wordhash.words(data, offsets)[0]
    found = [words >> np.uint64(64 - BITS), np.full(np.count_nonzero(words[1:] == words[:-1]), _AGAIN, np.uint64)]
    found += [_grams(data, n) + np.uint64((k + 1) << BITS) for k, n in enumerate(GRAM_LENGTHS)]
    numbers, counts = np.unique(np.concatenate([*found, [np.uint64(_ALWAYS)]]).astype(np.int64), return_counts=True)
    return numbers, (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """What each vector adds to the log odds of label 1, before averaging."""

    odds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of label 1 for each text; NULL counts as empty."""
        data, offsets = wordhash.text_bytes(texts)
        size = 1 << BITS
        words, starts = wordhash.words(data, offsets)
        again = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
        again[starts[:-1][starts[:-1] < len(words)]] = False
        total = np.concatenate([[0.0], np.cumsum(self.odds[(words >> np.uint64(64 - BITS)).astype(np.int64)])])
        repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[starts])
        odds = np.diff(total[starts]) + repeats * self.odds[_AGAIN] + self.odds[_ALWAYS]
        count = np.diff(starts) + repeats + 1.0
        for k, n in enumerate(GRAM_LENGTHS):
            table = self.odds[(k + 1) * size : (k + 2) * size]
            ends = np.maximum(offsets[1:] - n + 1, offsets[:-1])
            for at in range(0, len(data), PART_BYTES):
                part = table[_grams(data[at : at + PART_BYTES + n - 1], n)]
                total = np.concatenate([[0.0], np.cumsum(part)])
                odds += total[np.clip(ends - at, 0, len(part))] - total[np.clip(offsets[:-1] - at, 0, len(part))]
            count += ends - offsets[:-1]
        return 1 / (1 + np.exp(-odds / count))


def train(texts: list[str], labels: list[int], epochs: int = 5, rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Learn from texts with labels 0 and 1; without any texts every score is 0.5."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (_ALWAYS + 1, DIMENSIONS)).astype(np.float32)
    output = np.zeros((2, DIMENSIONS), np.float32)
    examples = [(*features(text), label) for text, label in zip(texts, labels)]
    steps = epochs * len(examples)
    for step, k in enumerate(k for _ in range(epochs) for k in random.permutation(len(examples))):
        numbers, weights, label = examples[k]
        average = weights @ vectors[numbers]
        chances = np.exp(output @ average)
        error = chances / chances.sum()
        error[label] -= 1
        error *= rate * (1 - step / steps)
        back = error @ output
        output -= np.outer(error, average)
        # Scaled by the weights' norm, a step moves a long text's average as far as a short one's.
        vectors[numbers] -= np.outer(weights / np.sqrt(weights @ weights), back)
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float64))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 4_000) -> QualityModel:
    """A model of `label_col` (0 or 1), trained on at most `sample` labelled documents picked by a hash of their ids.

    Rows of `labels` with a NULL id or label are passed over. The sample bounds what is sent to the
    machine that trains, whatever the size of the corpus.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(picked), "id").toPandas().sort_values(["id", "text", "label"]))
    return train(rows["text"].tolist(), rows["label"].astype(int).tolist())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the chance that each whole text has label 1, from 0 to 1.

    NULL and empty texts are scored alike. A column named `score_col` is replaced; all others are kept.
    """
    kept = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                scores = model.scores(part.column(text_col))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*part.schema.names, score_col])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(score_col, DoubleType())]))
