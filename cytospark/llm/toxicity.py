"""Toxicity scores from subword vectors.

A text is read in short passages. A passage is the bag of its words' pieces of 3 to 9 bytes; the
pieces' vectors are averaged and a linear softmax turns the average into the chance that the passage
is toxic. Vectors and softmax are trained together, so a misspelling that was never seen still
scores by the pieces that it shares with known words. Labels exist for whole texts only: training
starts with every passage of a toxic text as toxic, then keeps just those that the model finds so.
A text is scored by its most toxic passage and by its share of toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.labelled import score_column, score_texts, sigmoid, trained
from cytospark.llm.tables import read_table
from cytospark.llm.words import ALPHANUMERIC, slices, text_bytes

BUCKETS = 1 << 17
PIECE_BYTES = (3, 4, 5, 7, 9)
DIMENSIONS = 8
PASSAGE_WORDS = 3

#: Weights of a text's strongest passage, of its share of toxic passages, and the constant.
PRIOR = np.array([0.5, 0.5, 0.0])

#: Share of the passages of clean texts that are used for training; there are far more than needed.
CLEAN_SHARE = 0.5

_LOWER = np.where(ALPHANUMERIC, np.arange(256), 32).astype(np.uint32)
_LOWER[65:91] += 32


@dataclass
class Passages:
    """The passages of some texts.

    ``buckets`` has a column for each byte and a row for each piece length: the bucket of the piece
    that starts there, or ``BUCKETS`` if it would go on into the next word. A passage begins at
    column ``start``, has ``size`` pieces and belongs to text ``owner``.
    """

    buckets: np.ndarray
    start: np.ndarray
    size: np.ndarray
    owner: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return np.diff(np.append(self.start, self.buckets.shape[1]))

    def columns(self, chosen: np.ndarray) -> np.ndarray:
        """The columns of the chosen passages, one after the other."""
        n = self.length[chosen]
        return np.arange(n.sum()) + np.repeat(self.start[chosen] - (np.cumsum(n) - n), n)

    def only(self, keep: np.ndarray) -> "Passages":
        chosen = np.flatnonzero(keep)
        n = self.length[chosen]
        return Passages(self.buckets[:, self.columns(chosen)], np.cumsum(n) - n, self.size[chosen], self.owner[chosen])

    def odds(self, moves: np.ndarray) -> np.ndarray:
        """The mean of ``moves`` over each passage's pieces."""
        if not len(self.start):
            return np.zeros(0)
        moves = np.append(moves, np.float32(0))
        total = np.zeros(self.buckets.shape[1], np.float32)
        for row in self.buckets:
            total += moves[row]
        return np.add.reduceat(total, self.start, dtype=np.float64) / self.size


def find_passages(texts: pa.Array) -> Passages:
    """Cut texts into passages. Texts without words have none."""
    # One space stands before, between and after the words.
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    texts = texts.fill_null("").cast(pa.large_string())
    data, at = text_bytes(pc.binary_join_element_wise(space, texts, nothing))
    data = _LOWER[data]
    space = data == 32
    keep = ~space
    keep[:-1] |= space[:-1] & ~space[1:]
    word_at = np.flatnonzero(space & keep)
    owner = (np.searchsorted(at, word_at, "right") - 1).astype(np.int32)
    data = np.append(data[keep], np.full(max(PIECE_BYTES), 32, np.uint32))
    n = len(data) - max(PIECE_BYTES)
    word = np.append(np.flatnonzero(data[:n] == 32), n)
    length = np.diff(word)
    to_next = np.repeat(word[1:].astype(np.int32), length) - np.arange(n, dtype=np.int32)
    buckets = np.empty((len(PIECE_BYTES), n), np.int32)
    value = np.zeros(n, np.uint32)
    for i in range(max(PIECE_BYTES)):
        value = (value ^ data[i : i + n]) * np.uint32(0x01000193)
        if i + 1 in PIECE_BYTES:
            bucket = ((value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(15)
            bucket[to_next < i] = BUCKETS
            buckets[PIECE_BYTES.index(i + 1)] = bucket
    new_text = np.ones(len(owner), bool)
    new_text[1:] = owner[1:] != owner[:-1]
    first = np.flatnonzero(new_text)
    nth = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
    begin = np.flatnonzero(nth % PASSAGE_WORDS == 0)
    pieces = sum(np.maximum(length - size + 2, 0) for size in PIECE_BYTES)
    return Passages(buckets, word[begin], np.add.reduceat(pieces, begin) if len(begin) else pieces, owner[begin])


@dataclass
class ToxicityModel:
    """``pieces``: how far each bucket moves the softmax; ``weights`` turn passages into a text's score."""

    pieces: np.ndarray
    bias: float
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Of each text: its most toxic passage, the share of toxic passages (both as logs) and 1."""
        passages = find_passages(texts)
        owner = passages.owner
        out = np.tile([-10.0, -10.0, 1.0], (len(texts), 1))
        if len(owner):
            odds = passages.odds(self.pieces) + self.bias
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            count = np.diff(np.append(first, len(owner)))
            out[owner[first], 0] = np.maximum.reduceat(odds, first)
            out[owner[first], 1] = np.log(np.add.reduceat(sigmoid(odds), first) / count + 1e-4)
        return np.clip(out, -10, 10)

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights)


def _joined(parts: list[Passages]) -> Passages:
    """All parts as one. They are used up on the way, so that their buckets aren't held twice."""
    before = np.cumsum([0] + [p.buckets.shape[1] for p in parts])
    none = np.zeros(0, np.int64)
    start = np.concatenate([none, *(p.start + n for p, n in zip(parts, before, strict=False))])
    size, owner = np.concatenate([none, *(p.size for p in parts)]), np.concatenate([none, *(p.owner for p in parts)])
    buckets = np.empty((len(PIECE_BYTES), before[-1]), np.int32)
    for lo, hi in zip(before[:-1], before[1:], strict=True):
        buckets[:, lo:hi] = parts.pop(0).buckets
    return Passages(buckets, start, size, owner)


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 10, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax on texts labelled 1 (toxic) or 0."""
    rng = np.random.default_rng(seed)
    parts = []
    for lo, hi in slices(texts):
        part = find_passages(texts.slice(lo, hi - lo))
        part.owner += lo
        parts.append(part.only((toxic[part.owner] == 1) | (rng.random(len(part.owner)) < CLEAN_SHARE)))
    passages = _joined(parts)
    length, size, owner = passages.length, passages.size, passages.owner
    spare = rng.random(len(texts)) < 0.2  # fits the weights of whole texts only
    label = toxic[owner].astype(bool)
    vectors = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    usable = ~spare[owner]
    chosen = np.flatnonzero(label & usable)
    clean = np.flatnonzero(~label & usable)
    squares = np.full(BUCKETS + 1, 1e-3, np.float32)
    for epoch in range(epochs if len(chosen) and len(clean) else 0):
        if epoch >= 2:  # of a toxic text, keep the passages that look toxic, and its strongest one
            odds = passages.odds((vectors @ (softmax[:, 1] - softmax[:, 0]))[:-1]) + bias[1] - bias[0]
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, owner, odds)
            chosen = np.flatnonzero(label & usable & ((odds >= best[owner]) | (odds > 2)))
        others = rng.choice(clean, min(len(clean), max(4 * len(chosen), 20_000)), replace=False)
        rows = rng.permutation(np.concatenate((chosen, others)))
        # Both classes weigh the same in every epoch.
        weight = np.where(label, len(rows) / (2 * len(chosen)), len(rows) / (2 * len(others)))
        for part in np.array_split(rows, max(1, len(rows) // 1024)):
            n = length[part]
            ids = passages.buckets[:, passages.columns(part)]
            ids, whose = ids[ids < BUCKETS], np.broadcast_to(np.repeat(np.arange(len(part)), n), ids.shape)[ids < BUCKETS]
            order = np.argsort(whose, kind="stable")
            ids, n = ids[order], size[part]
            mean = np.add.reduceat(vectors[ids], np.cumsum(n) - n) / n[:, None]
            logits = mean @ softmax + bias
            chance = sigmoid(logits[:, 1] - logits[:, 0])
            error = ((chance - label[part]) * weight[part] / len(part)).astype(np.float32)
            both = np.stack((-error, error), 1)
            back = np.repeat((both @ softmax.T) / n[:, None], n, axis=0)
            used, place = np.unique(ids, return_inverse=True)
            change = np.stack([np.bincount(place, back[:, d], len(used)) for d in range(DIMENSIONS)], 1) * len(part)
            squares[used] += (change**2).mean(1)
            vectors[used] -= (0.5 * change / np.sqrt(squares[used])[:, None]).astype(np.float32)
            softmax -= 0.5 * (mean.T @ both)
            bias -= 0.5 * both.sum(0)
    model = ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0]))[:-1].astype(np.float32), float(bias[1] - bias[0]), PRIOR)
    held = np.flatnonzero(spare)
    spared = texts.take(pa.array(held))
    features = [model.features(spared.slice(lo, hi - lo)) for lo, hi in slices(spared)]
    model.weights = _logistic(np.concatenate([*features, np.zeros((0, 3))]), toxic[held])
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``PRIOR`` for want of rows."""

    def loss(weights: np.ndarray) -> float:
        odds = x @ weights
        return float((np.logaddexp(0, odds) - y * odds).sum() + 0.05 * ((weights - PRIOR) ** 2).sum())

    weights = PRIOR
    for _ in range(50):
        p = sigmoid(x @ weights)
        slope = x.T @ (y - p) - 0.1 * (weights - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_texts: int = 1500) -> DataFrame:
    """Score every text of ``docs`` by a model trained on those with a ``toxic`` label.

    Up to ``training_texts`` texts of each class are used for training, whatever the table's size.

    Returns a row for each row of ``docs``: ``doc_id``, ``held_out`` (never used for training),
    ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5). A null, empty or wordless text
    scores as one without a toxic passage. Labels other than 0 and 1 are ignored, of two labels
    for one id the larger counts, and without labels of both classes scores mean nothing but are
    still given. Other columns are not read.
    """
    model = trained(train, docs, labels, "toxic", training_texts)
    return score_texts(docs, model.score, 0.5)


def without_toxic(docs: DataFrame, labels: DataFrame, training_texts: int = 1500) -> DataFrame:
    """The rows of ``docs`` whose text ``toxicity_scores`` would not predict to be toxic, unchanged."""
    score = score_column(trained(train, docs, labels, "toxic", training_texts).score)
    return docs.where(score(F.col("text").cast("string")) < 0.5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
