"""Exact duplicates against a history of known texts.

The digests of texts seen before are kept in a minimal perfect hash: a
function that gives each of n known digests its own slot out of n, stored in
a few bits a key, without the keys. The slots hold the whole digests with the
number of the document that stands for each text and how often it occurred.
A new digest is looked up by one slot access and compared byte by byte, since
the function also gives unknown digests a slot. The index is split into shards
by digest, each built and searched in one task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import checkpointed, reads

# Digests a shard holds on average, at most.
SHARD_KEYS = 1 << 17
# Bits for each key that a level still has to place.
SPREAD = 2
INDEX_SCHEMA = ("shard int, n_keys long, levels array<binary>, digests binary, winners binary, "
                "counts binary")
GROUPS_SCHEMA = "digest binary, keep_id long, group_size long"
# Stands for a missing document number among the winners.
NO_ID = np.iinfo(np.int64).min


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests, given as rows of four 64-bit words, fall at one level."""
    mixed = (words[:, 0] + np.uint64(level) * words[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29)) ^ words[:, 2]) % np.uint64(size)


def build_levels(words: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct digests as a cascade of bit maps.

    Each level spreads the keys still open over a bit map; keys alone at their
    place set the bit and are done, the others go on to the next level
    (Limasset et al., "Fast and scalable minimal perfect hashing", 2017).
    """
    levels = []
    while len(words):
        size = SPREAD * len(words) + 1
        at = _positions(words, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        words = words[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot of each digest: its own for known ones, any or -1 for others."""
    slots = np.full(len(words), -1, np.int64)
    open_rows, before = np.arange(len(words)), 0
    for level, alone in enumerate(levels):
        at = _positions(words[open_rows], level, len(alone))
        rank = np.cumsum(alone) + (before - 1)
        placed = alone[at]
        slots[open_rows[placed]] = rank[at[placed]]
        open_rows, before = open_rows[~placed], before + int(alone.sum())
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _ids(values: pd.Series) -> np.ndarray:
    return values.astype("Int64").fillna(NO_ID).to_numpy(np.int64)


def _build_shard(key: tuple, known: pd.DataFrame) -> pd.DataFrame:
    words = _words(known["digest"])
    levels = build_levels(words)
    order = np.argsort(find_slots(levels, words))
    return pd.DataFrame({
        "shard": [key[0]], "n_keys": [len(words)],
        "levels": [[np.packbits(x).tobytes() + len(x).to_bytes(8, "little") for x in levels]],
        "digests": [words[order].tobytes()],
        "winners": [_ids(known["keep_id"])[order].tobytes()],
        "counts": [known["group_size"].to_numpy(np.int64)[order].tobytes()],
    })


def _merge_shard(index: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
    """Fold a batch's distinct digests into a shard; unknown ones are added."""
    words, ids = _words(batch["digest"]), _ids(batch["keep_id"])
    sizes = batch["group_size"].to_numpy(np.int64)
    if len(index):
        row = index.iloc[0]
        levels = [np.unpackbits(np.frombuffer(x[:-8], np.uint8),
                                count=int.from_bytes(x[-8:], "little")).astype(bool)
                  for x in row["levels"]]
        digests = np.frombuffer(row["digests"], "<u8").reshape(-1, 4)
        winners = np.frombuffer(row["winners"], np.int64).copy()
        counts = np.frombuffer(row["counts"], np.int64).copy()
        slots = find_slots(levels, words)
        known = (slots >= 0) & (digests[slots] == words).all(1)
        winners[slots[known]] = np.maximum(winners[slots[known]], ids[known])
        counts[slots[known]] += sizes[known]
        words = np.concatenate([digests, words[~known]])
        ids = np.concatenate([winners, ids[~known]])
        sizes = np.concatenate([counts, sizes[~known]])
    whole = np.ascontiguousarray(words).tobytes()
    return pd.DataFrame({
        "digest": [whole[i:i + 32] for i in range(0, len(whole), 32)],
        "keep_id": pd.Series(ids, dtype="Int64").mask(ids == NO_ID),
        "group_size": sizes,
    })


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest document number and the row count."""
    return rows.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The index of known digests, one row per shard, from ``digest_groups`` rows."""
    return history.select(_shard(shards), "*").groupBy("shard").applyInPandas(
        _build_shard, INDEX_SCHEMA)


def merge_batch(index: DataFrame, batch: DataFrame, shards: int) -> DataFrame:
    """All known groups after a batch: repeats join theirs, new texts get their own."""
    return index.groupBy("shard").cogroup(
        batch.select(_shard(shards), "*").groupBy("shard")
    ).applyInPandas(_merge_shard, GROUPS_SCHEMA)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``documents``.

    Texts are equal when their UTF-8 bytes are; null counts as empty. The row
    with the largest ``doc_id`` stays. Rows up to the middle ``doc_id`` form the
    history that is indexed, later rows are the batch looked up in it. Copies
    are counted before every shuffle, so a text that fills a third of the table
    reaches a shard as one row. Repeated rows get the same decision each; a row
    without ``doc_id`` is kept only if no equal text has one. Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = checkpointed(documents.select(
        F.col("doc_id").cast("long"),
        F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("digest")))
    about = rows.agg(F.percentile_approx("doc_id", 0.5).alias("middle"),
                     F.approx_count_distinct("digest").alias("n")).first()
    old = F.coalesce(F.col("doc_id") <= F.lit(about["middle"]), F.lit(True))
    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
                 -(-about["n"] // SHARD_KEYS))
    index = build_index(digest_groups(rows.where(old)), shards)
    groups = checkpointed(merge_batch(index, digest_groups(rows.where(~old)), shards))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


@reads("documents")
def document_copies(documents: DataFrame) -> DataFrame:
    """Exact copies in the whole corpus, and the document that stays of each."""
    return exact_duplicates(documents)
