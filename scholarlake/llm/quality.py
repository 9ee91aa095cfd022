"""Document quality by attention over passages.

Only whole documents are labelled, but a document can be good in most places
and junk in some. Every passage is encoded by itself; gated attention (Ilse et
al., "Attention-based deep multiple instance learning", 2018) learns from the
document labels how much each passage counts, and the weighted passages
together give the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.words import Adagrad, encoded, fold_of, groups_of, labelled_sample, sigmoid, word_hashes
from scholarlake.session import reads

PASSAGE_WORDS = 64
# Word shapes are hashed to this many counted features.
SHAPES = 64
# Most labelled documents that are learned from.
SAMPLE_DOCUMENTS = 8000
SCORE_WORDS = 1 << 17
# A character's class: letters, upper-case letters, digits, sentence marks, other signs, non-ASCII.
_CLASSES = bytes.maketrans(bytes(range(256)), bytes(
    ord("n") if c >= 128 else ord("a") if chr(c).islower() else ord("A") if chr(c).isupper()
    else ord("9") if chr(c).isdigit() else ord(".") if chr(c) in ".,;:'?-" else ord("#")
    for c in range(256)))


def passages(words: list[bytes]) -> np.ndarray:
    """One row of features for each passage of a text's white-space words.

    Shares of word endings by character class, the share of different words, the
    share of words that repeat the one before, and the mean word length. A text
    without words is one passage of zeros.
    """
    n = max(1, -(-len(words) // PASSAGE_WORDS))
    found = np.zeros((n, SHAPES + 4), np.float32)
    if not words:
        return found
    passage = np.arange(len(words)) // PASSAGE_WORDS
    size = np.bincount(passage)
    # An ending of three characters tells capitals, signs and digits from plain words.
    endings = b" ".join([w[-3:] for w in words]).translate(_KEEP_SPACE).split(b" ")
    shape = word_hashes(endings) * 2654435761 % (1 << 32) % SHAPES
    found[:, :SHAPES] = np.bincount(passage * SHAPES + shape, minlength=n * SHAPES).reshape(n, -1)
    hashes = word_hashes(words)
    different = np.unique(passage << 32 | hashes) >> 32
    found[:, SHAPES] = np.bincount(different, minlength=n)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    found[:, SHAPES + 1] = np.bincount(passage[again], minlength=n)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    found[:, SHAPES + 2] = np.bincount(passage, weights=np.minimum(lengths, 40) / 10)
    found /= size[:, None]
    found[:, SHAPES + 3] = size / PASSAGE_WORDS
    return found


_KEEP_SPACE = _CLASSES[:32] + b" " + _CLASSES[33:]


class PassageNetwork:
    """A passage encoder, gated attention over passages, and a logistic output."""

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 1):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (SHAPES + 4, hidden), "shift": (hidden,), "look": (hidden, gates),
                  "gate": (hidden, gates), "weigh": (gates,), "out": (hidden,), "bias": (1,)}
        self.parameters = {k: draw.normal(0, 0.3, s) for k, s in shapes.items()}

    def forward(self, rows: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> dict:
        p = self.parameters
        code = np.tanh(rows @ p["encode"] + p["shift"])
        look, gate = np.tanh(code @ p["look"]), sigmoid(code @ p["gate"])
        weight = (look * gate) @ p["weigh"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, begins), counts))
        weight /= np.repeat(np.add.reduceat(weight, begins), counts)
        whole = np.add.reduceat(code * weight[:, None], begins)
        return {"code": code, "look": look, "gate": gate, "weight": weight, "whole": whole,
                "score": sigmoid(whole @ p["out"] + p["bias"])}

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        counts = np.array([len(t) for t in texts])
        return self.forward(np.concatenate(texts), np.cumsum(counts) - counts, counts)["score"]

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, *, rounds: int = 30,
              batch: int = 64, rate: float = 0.05, seed: int = 2) -> None:
        """Log-loss descent through the attention weights."""
        draw, steps, p = np.random.default_rng(seed), Adagrad(self.parameters, rate), self.parameters
        for _ in range(rounds):
            order = draw.permutation(len(texts))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                rows = np.concatenate([texts[i] for i in chosen])
                counts = np.array([len(texts[i]) for i in chosen])
                begins = np.cumsum(counts) - counts
                f = self.forward(rows, begins, counts)
                error = (f["score"] - labels[chosen]) / len(chosen)
                to_whole = np.repeat(error[:, None] * p["out"], counts, 0)
                pull = (to_whole * f["code"]).sum(1)
                mean = np.repeat(np.add.reduceat(f["weight"] * pull, begins), counts)
                to_weight = f["weight"] * (pull - mean)
                to_look = to_weight[:, None] * p["weigh"] * f["gate"] * (1 - f["look"] ** 2)
                to_gate = to_weight[:, None] * p["weigh"] * f["look"] * f["gate"] * (1 - f["gate"])
                to_code = (to_whole * f["weight"][:, None] + to_look @ p["look"].T
                           + to_gate @ p["gate"].T) * (1 - f["code"] ** 2)
                gradients = {
                    "out": error @ f["whole"], "bias": error.sum(keepdims=True),
                    "weigh": to_weight @ (f["look"] * f["gate"]), "look": f["code"].T @ to_look,
                    "gate": f["code"].T @ to_gate, "encode": rows.T @ to_code, "shift": to_code.sum(0)}
                for name, gradient in gradients.items():
                    steps.step(name, gradient)


def _encode(text: str | None) -> np.ndarray:
    return passages((text or "").encode().split())


def train(sample: DataFrame) -> PassageNetwork:
    """A network that has learned from the columns ``text`` and ``quality``."""
    network = PassageNetwork()
    rows, texts = encoded(sample, _encode)
    if texts:
        network.learn(texts, rows["quality"].to_numpy(float))
    return network


def quality_scores(documents: DataFrame, labels: DataFrame, *, folds: int = 5,
                   held_out: int = 0) -> DataFrame:
    """(doc_id, score) for every row of ``documents``; higher is better.

    ``score`` is the probability of quality 1, from the text alone. ``labels``
    with ``doc_id`` and ``quality`` train the network, except those whose id
    falls into the held-out fold. A null or empty text scores as one empty
    passage. Repeated rows score alike, a null ``doc_id`` is passed on, other
    columns are ignored, and an empty table gives an empty result. Without any
    labels, scores mean nothing.
    """
    columns = documents.select("doc_id", "text")
    network = train(labelled_sample(columns, labels, "quality", folds=folds, held_out=held_out,
                                    most=SAMPLE_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(_encode, batch["text"].to_pylist())
            scores = [network.score(group) for _, group in groups_of(texts, SCORE_WORDS // PASSAGE_WORDS)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate([np.empty(0), *scores]))],
                names=["doc_id", "score"])

    return columns.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        run, "doc_id long, score double")


@reads("documents", "labels")
def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document in the corpus; every fifth fold stays unseen in training."""
    return quality_scores(documents, labels).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
