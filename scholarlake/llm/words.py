"""Words and labelled samples that several text operators share."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(ord(chr(c).lower()) if c >= 128 or chr(c).isalnum() else 32 for c in range(128)
              ) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 32-bit hash of each word, the same in every process."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def groups_of(items: Iterable[list], size: int) -> Iterator[tuple[int, list[list]]]:
    """Consecutive lists with about ``size`` elements in all, and the first one's place."""
    group, held, first = [], 0, 0
    for i, item in enumerate(items):
        group.append(item)
        held += len(item)
        if held >= size:
            yield first, group
            group, held, first = [], 0, i + 1
    if group:
        yield first, group


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, *, folds: int,
                    held_out: int, most: int) -> DataFrame:
    """Up to ``most`` documents with a label, none of them from the held-out fold.

    The ids are drawn by their hash, so the sample is the same in every run.
    Returns the columns of ``documents`` and ``label``; rows without a label do
    not take part.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias(label))
        .where(F.col(label).isNotNull() & (fold_of("doc_id", folds) != held_out))
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.join(F.broadcast(chosen), "doc_id")


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoded(sample: DataFrame, encode: Callable[[str | None], np.ndarray]) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """The rows of a sample in order of ``doc_id``, and their texts encoded.

    Texts are encoded where they lie; only their codes and the other columns
    reach Spark's driver.
    """
    others = [f for f in sample.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [encode(text.as_py()) for text in batch["text"]]
            yield batch.drop_columns("text").append_column(
                "code", pa.array([code.tobytes() for code in codes], pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    rows = sample.select(*[f.name for f in others], "text").mapInArrow(
        run, f"{fields}, code binary").toPandas().sort_values("doc_id")
    kind = encode(None)
    return rows.drop(columns="code"), [
        np.frombuffer(code, kind.dtype).reshape(-1, *kind.shape[1:]) for code in rows["code"]]


class Adagrad:
    """Gradient steps that shrink with the gradients a parameter has seen."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate = parameters, rate
        self.seen = {k: np.full_like(v, 1e-6) for k, v in parameters.items()}

    def step(self, name: str, gradient: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Move one parameter, or only some different ``rows`` of it."""
        at = slice(None) if rows is None else rows
        self.seen[name][at] += gradient ** 2
        self.parameters[name][at] -= self.rate * gradient / np.sqrt(self.seen[name][at])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
