"""Toxic documents by a convolutional text classifier.

Words are hashed to learned embeddings. Filters over one, two and three
neighbouring words look for telling phrases; each filter's largest answer
anywhere in the document goes into a logistic score, so one insult in a long
text counts as much as in a short one. Labels train the network on a bounded
sample; a threshold for each language is calibrated on all other labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.words import (
    Adagrad, encoded, fold_of, groups_of, labelled_sample, sigmoid, split_words, word_hashes,
)
from scholarlake.session import checkpointed, reads

BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
# Most labelled documents that are learned from.
SAMPLE_DOCUMENTS = 12_000
SCORE_WORDS = 1 << 16
# Labelled documents of all languages that count beside a language's own for its threshold.
COMMON_ROWS = 100
# Steps in which log-odds are counted for the thresholds, for each unit.
GRADES = 32


class TextNetwork:
    """Hashed embeddings, convolutions of several widths, max pooling, logistic output."""

    def __init__(self, size: int = 12, filters: int = 12, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.filters = filters
        self.parameters = {"words": draw.normal(0, 0.03, (BUCKETS + 1, size)).astype(np.float32),
                           "out": draw.normal(0, 0.3, filters * len(WIDTHS)).astype(np.float32),
                           "bias": np.full(1, -2, np.float32)}
        for width in WIDTHS:
            self.parameters[f"filter{width}"] = draw.normal(
                0, 0.5, (width * size, filters)).astype(np.float32)
        self.parameters["words"][BUCKETS] = 0  # stands behind each text's last word

    @staticmethod
    def encode(words: list[bytes]) -> np.ndarray:
        return np.concatenate([word_hashes(words) % BUCKETS, np.full(max(WIDTHS), BUCKETS)]).astype(np.int32)

    def answers(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Each filter's answer at each word; behind the last words it is that of no word."""
        vectors = self.parameters["words"][ids]
        weights = self.parameters[f"filter{width}"].reshape(width, -1, self.filters)
        total = vectors @ weights[0]
        for i in range(1, width):
            total[:-i] += vectors[i:] @ weights[i]
        return total

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        ids = np.concatenate(texts)
        begins = np.cumsum([0, *[len(t) for t in texts[:-1]]])
        pooled = np.hstack([np.maximum.reduceat(self.answers(ids, w), begins) for w in WIDTHS])
        pooled = np.maximum(pooled, 0)
        return sigmoid(pooled @ self.parameters["out"] + self.parameters["bias"])

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, *, rounds: int = 8,
              batch: int = 32, rate: float = 0.05, keep: float = 0.5, seed: int = 2) -> None:
        """Log-loss descent; only the words that gave a filter's largest answer move.

        Each round sees a random share ``keep`` of every text's words, so that all of
        its telling words are learned and not the strongest alone.
        """
        draw, steps = np.random.default_rng(seed), Adagrad(self.parameters, rate)
        size = self.parameters["words"].shape[1]
        for _ in range(rounds):
            order = draw.permutation(len(texts))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                seen = [texts[i][(draw.random(len(texts[i])) < keep) | (texts[i] == BUCKETS)]
                        for i in chosen]
                ids, ends = np.concatenate(seen), np.cumsum([len(t) for t in seen])
                begins = [0, *ends[:-1]]
                best, pooled = [], []
                for width in WIDTHS:
                    answer = self.answers(ids, width)
                    top = np.array([a + answer[a:b].argmax(0) for a, b in zip(begins, ends)])
                    best.append(top)
                    pooled.append(np.take_along_axis(answer, top, 0))
                pooled = np.hstack(pooled)
                out = self.parameters["out"]
                error = (sigmoid(np.maximum(pooled, 0) @ out + self.parameters["bias"])
                         - labels[chosen]) / len(chosen)
                back = np.where(pooled > 0, error[:, None] * out, 0).astype(np.float32)
                moved, pushes = [], []
                for k, (width, top) in enumerate(zip(WIDTHS, best)):
                    part = back[:, k * self.filters:(k + 1) * self.filters]
                    near = ids[np.minimum(top[..., None] + np.arange(width), len(ids) - 1)]
                    vectors = self.parameters["words"][near].reshape(*top.shape, -1)
                    weights = self.parameters[f"filter{width}"]
                    pushes.append((part[..., None] * weights.T).reshape(-1, size))
                    moved.append(near.ravel())
                    steps.step(f"filter{width}", np.einsum("df,dfv->vf", part, vectors))
                rows, place = np.unique(np.concatenate(moved), return_inverse=True)
                push = np.zeros((len(rows), size), np.float32)
                np.add.at(push, place, np.concatenate(pushes))
                push[rows == BUCKETS] = 0
                steps.step("words", push, rows)
                steps.step("out", error @ np.maximum(pooled, 0))
                steps.step("bias", np.array([error.sum()], np.float32))


def grades(scores: np.ndarray) -> np.ndarray:
    """Scores as whole steps of log-odds; 0.5 is the lower end of grade 0."""
    scores = np.clip(scores.astype(float), 1e-9, 1 - 1e-9)
    return np.floor(GRADES * np.log(scores / (1 - scores))).astype(np.int32)


def best_grade(counts: pd.DataFrame) -> int:
    """The grade from which calling a text toxic makes the fewest mistakes.

    ``counts`` has the number ``n`` of labelled texts and of ``toxic`` ones for each ``grade``.
    """
    counts = counts.groupby("grade")[["n", "toxic"]].sum().sort_index(ascending=False)
    steps, toxic = counts.index.to_numpy(), counts["toxic"].to_numpy()
    wrong = np.cumsum(counts["n"].to_numpy() - 2 * toxic) + toxic.sum()
    at = int(np.argmin(wrong)) if len(wrong) else 0
    if not len(wrong) or wrong[at] >= toxic.sum():
        return 0
    below = steps[at + 1] + 1 if at + 1 < len(steps) else steps[at]
    return int(steps[at] + below) // 2


def _encode(text: str | None) -> np.ndarray:
    return TextNetwork.encode(split_words(text))


def train(sample: DataFrame) -> tuple[TextNetwork, list[int]]:
    """A network, and the ids it has learned from; every fifth row is left for the thresholds."""
    network = TextNetwork()
    rows, texts = encoded(sample, _encode)
    seen = np.arange(len(rows)) % 5 != 0
    rows = rows[seen]
    if len(rows):
        network.learn([text for text, used in zip(texts, seen) if used], rows["toxic"].to_numpy(np.float32))
    return network, rows["doc_id"].astype(int).unique().tolist()


def calibrate(scored: DataFrame, labels: DataFrame, learned: list[int], *, folds: int,
              held_out: int) -> tuple[dict[str, int], int]:
    """Least toxic grades by language, and the one for all other languages.

    They come from every labelled row of ``scored`` that is neither in the
    held-out fold nor among the ``learned`` ids. ``COMMON_ROWS`` of all languages
    count with those of a language, so that a few rows do not decide alone.
    """
    known = scored.sparkSession.createDataFrame([(i,) for i in learned], "doc_id long")
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label")).where(
        F.col("label").isNotNull() & (fold_of("doc_id", folds) != held_out)).dropDuplicates(["doc_id"])
    counts = (
        scored.select("doc_id", "lang", "grade").join(marks.join(F.broadcast(known), "doc_id", "left_anti"), "doc_id")
        .groupBy("lang", "grade").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).toPandas())
    common = counts.assign(**{c: counts[c] * COMMON_ROWS / max(1, counts["n"].sum()) for c in ("n", "toxic")})
    own = {language: best_grade(pd.concat([part, common])) for language, part in counts.groupby("lang")}
    return own, best_grade(counts)


def toxicity_scores(documents: DataFrame, labels: DataFrame, *, folds: int = 3,
                    held_out: int = 1) -> DataFrame:
    """(doc_id, text_hash, score, toxic) for every row of ``documents``.

    ``score`` is the probability of the label, from the text alone; ``toxic``
    holds it against the threshold of the document's language. ``labels`` with
    ``doc_id`` and ``toxic`` train the network, except those whose id falls into
    the held-out fold. A null or empty text scores as a text without telling
    words. Repeated rows score alike, a null ``doc_id`` is passed on, other
    columns are ignored, and an empty table gives an empty result. Without any
    labels, scores mean nothing and nothing is called toxic.
    """
    columns = documents.select("doc_id", "text", "lang")
    sample = labelled_sample(columns, labels, "toxic", folds=folds, held_out=held_out,
                             most=SAMPLE_DOCUMENTS)
    network, learned = train(sample)
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(_encode, batch["text"].to_pylist())
            scores = [shared.value.score(group) for _, group in groups_of(texts, SCORE_WORDS)]
            found = np.concatenate([np.empty(0), *scores]).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], batch["lang"], pa.array(found), pa.array(grades(found))],
                names=["doc_id", "text_hash", "lang", "score", "grade"])

    scored = columns.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text", "lang",
    ).mapInArrow(run, "doc_id long, text_hash long, lang string, score double, grade int")
    if not learned:
        return scored.select("doc_id", "text_hash", "score", F.lit(False).alias("toxic"))
    scored = checkpointed(scored)
    own, other = calibrate(scored, labels, learned, folds=folds, held_out=held_out)
    limits = documents.sparkSession.createDataFrame(list(own.items()), "lang string, least int")
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "text_hash", "score", (F.col("grade") >= F.coalesce("least", F.lit(other))).alias("toxic"))


@reads("documents", "labels")
def toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document in the corpus; every third fold stays unseen in training."""
    return toxicity_scores(documents, labels).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic")
