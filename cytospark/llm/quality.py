"""Quality scores by attention over passages.

A text is a bag of passages of 50 words with one label for the whole. Each passage is described by
its words (hashed into bins, so that any word has a place) and its make-up (capitals, digits, symbols,
word lengths, repetition), encoded by a small network, and weighed by gated attention, which learns which passages tell good texts from bad. The
weighted mean of the encodings gives the score. Encoder, attention and output are trained together.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cytospark.llm.labelled import score_texts, sigmoid, trained
from cytospark.llm.tables import read_table
from cytospark.llm.words import NON_SPACE, locate_words, mix, rolling, text_bytes

PASSAGE_WORDS = 50
HIDDEN = 16
#: Bins that words are hashed into.
WORD_BINS = 128
#: Added to the spread of every feature, so that rare words don't outweigh the rest.
SCALE_FLOOR = 0.1
#: A text counts as good from this score on.
THRESHOLD = 0.3

#: Kinds of bytes whose shares are features: capitals, digits, symbols, common punctuation, line breaks.
KINDS = (string.ascii_uppercase, string.digits, "!\"#$%&()*+/:;<=>?@[\\]^_`{|}~", ",.'-", "\n")
_KIND_OF_BYTE = np.array([next((k for k, c in enumerate(KINDS) if chr(b) in c), -1) for b in range(256)])


def _first_seen(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True where a value comes up for the first time with its owner."""
    key = mix(values ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    out = np.empty(len(key), bool)
    out[order] = new
    return out


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the text of each. A text without words is one passage of zeros."""
    data, text_at = text_bytes(texts)
    hashes, at, start = locate_words(texts, NON_SPACE)
    n_words = np.diff(at)
    passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    owner = np.repeat(np.arange(len(texts)), passages)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
    word_text = np.repeat(np.arange(len(texts)), n_words)
    word_passage = (np.cumsum(passages) - passages)[word_text] + (np.arange(len(hashes)) - at[word_text]) // PASSAGE_WORDS
    size = np.bincount(word_passage, minlength=len(owner))
    # A text's first passage begins with the text, every other one with its first word.
    begin = text_at[owner]
    begin[nth > 0] = start[(at[owner] + nth * PASSAGE_WORDS)[nth > 0]]
    kinds, ends = _KIND_OF_BYTE[data], np.append(begin, len(data))
    length = np.diff(ends)
    shares = np.stack([np.diff(np.append(0, np.cumsum(kinds == k))[ends]) for k in range(len(KINDS))], 1)
    triples = np.append(rolling(hashes, 3), np.zeros(min(2, len(hashes)), np.uint64))
    new_word = np.bincount(word_passage, _first_seen(word_passage, hashes), len(owner))
    new_triple = np.bincount(word_passage, _first_seen(word_text, triples), len(owner))
    full = np.maximum(size, 1)
    features = np.column_stack(
        (np.sqrt(shares / np.maximum(length, 1)[:, None]), new_word / full, new_triple / full, np.log1p(length / full) / 3, size / PASSAGE_WORDS)
    )
    features[size == 0] = 0
    word_bin = word_passage * WORD_BINS + (mix(hashes) % np.uint64(WORD_BINS)).astype(np.int64)
    words = np.bincount(word_bin, minlength=len(owner) * WORD_BINS).reshape(-1, WORD_BINS).astype(np.float32)
    words /= full[:, None].astype(np.float32)
    return np.concatenate((features.astype(np.float32), np.sqrt(words, out=words)), 1), owner


@dataclass
class QualityModel:
    """The network's weights by name."""

    w: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x``, sorted by their text ``owner``, each text having one or more."""
        w = self.w
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        encode = w["encode"] / w["scale"][:, None]
        code = np.tanh(x @ encode.astype(x.dtype) - w["mean"] @ encode + w["encode0"])
        view, gate = np.tanh(code @ w["view"]), sigmoid(code @ w["gate"])
        odds = (view * gate) @ w["attend"]
        weight = np.exp(odds - np.maximum.reduceat(odds, first)[owner])
        weight /= np.add.reduceat(weight, first)[owner]
        pooled = np.add.reduceat(weight[:, None] * code, first)
        return {"code": code, "view": view, "gate": gate, "weight": weight, "pooled": pooled, "score": sigmoid(pooled @ w["out"] + w["out0"])}

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.forward(*passage_features(texts))["score"] if len(texts) else np.zeros(0)


def train(texts: pa.Array, good: np.ndarray, steps: int = 300, seed: int = 5) -> QualityModel:
    """Fit the network to texts labelled 1 (good) or 0, by Adam over all passages at once."""
    rng = np.random.default_rng(seed)
    x, owner = passage_features(texts) if len(texts) else (np.zeros((0, len(KINDS) + 4 + WORD_BINS)), np.zeros(0, int))
    shape = {"encode": (x.shape[1], HIDDEN), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,)}
    w = {k: rng.normal(0, 1 / np.sqrt(v[0]), v) for k, v in shape.items()} | {"encode0": np.zeros(HIDDEN), "out0": np.zeros(1)}
    usual = (x.mean(0), x.std(0) + SCALE_FLOOR) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    model = QualityModel(w | dict(zip(("mean", "scale"), usual, strict=True)))
    if len(np.unique(good)) < 2:
        return model
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    scaled = (x - usual[0]) / usual[1]
    for step in range(1, steps + 1):
        w, f = model.w, model.forward(x, owner)
        error = (f["score"] - good) / len(good)
        back = error[owner, None] * w["out"]  # to the pooled encoding of each passage's text
        moved = f["weight"] * ((f["code"] - f["pooled"][owner]) * back).sum(1)
        to_view = moved[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = moved[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_code = (f["weight"][:, None] * back + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        slopes = {
            "encode": scaled.T @ to_code,
            "encode0": to_code.sum(0),
            "view": f["code"].T @ to_view,
            "gate": f["code"].T @ to_gate,
            "attend": (f["view"] * f["gate"]).T @ moved,
            "out": f["pooled"].T @ error,
            "out0": error.sum(keepdims=True),
        }
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            w[k] = w[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, training_texts: int = 1000) -> DataFrame:
    """Score every text of ``docs`` by a model trained on those with a ``quality`` label.

    Up to ``training_texts`` texts of each class are used for training, whatever the table's size.
    Returns a row for each row of ``docs``: ``doc_id``, ``held_out`` (never used for training),
    ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from a score of 0.3). A null,
    empty or blank text is scored as one empty passage. Labels other than 0 and 1 are ignored, of
    two labels for one id the larger counts, and without labels of both classes scores mean nothing
    but are still given. Other columns are not read.
    """
    model = trained(train, docs, labels, "quality", training_texts)
    return score_texts(docs, model.score, THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
