"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes, so texts that share most shingles differ in few bits. To find all
pairs within ``max_distance`` bits, the search meets in the middle: every
distinct fingerprint emits all values within half that distance, and two
fingerprints that are close enough emit a common value. One shuffle on the
values brings them together, and the bits of every meeting are counted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from scholarlake.operators.graph import connected_components
from scholarlake.session import checkpointed, reads

HASH_SEED = 42
# Shingles whose bits are unpacked at once, which bounds memory for long texts.
VOTE_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text.

    A-Z is lower-cased and words are split at ASCII white space. Repeated
    shingles vote each time; a text shorter than a shingle votes as a whole.
    A text without words, or a null one, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", n)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, VOTE_ROWS):
        part = hashes[start:start + VOTE_ROWS].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a string column, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def _ball(radius: int) -> Column:
    """An array of every 64-bit mask with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1)
             for bits in combinations(range(64), r)]
    return F.array(*[F.lit(int(np.uint64(m).view(np.int64))) for m in masks])


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(src, dst) links that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct ``fp`` values. For an even distance, all
    fingerprints that meet in one value are within it of each other, so
    each is linked to the least one there instead of to all others:
    the same components from fewer links. For an odd distance one side emits
    the smaller and the other the larger half, and every close pair is a link.
    A value is met by no more fingerprints than its ball holds (65 for two
    bits), however many documents there are.
    """
    half = max_distance // 2

    def emitted(radius: int) -> DataFrame:
        return prints.select("fp", F.explode(_ball(radius)).alias("mask")).select(
            "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"))

    if max_distance % 2:
        other = emitted(half + 1).select(F.col("fp").alias("fp2"), "value")
        met = emitted(half).join(other, "value").where("fp > fp2")
    else:
        least = F.min("fp").over(Window.partitionBy("value"))
        met = emitted(half).withColumn("fp2", least).where("fp <> fp2")
    return (
        met.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= max_distance)
        .select(F.col("fp").alias("src"), F.col("fp2").alias("dst")).distinct()
    )


def near_duplicate_groups(documents: DataFrame, *, shingle_words: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash, component) for every row of ``documents``.

    ``component_id`` is the least ``doc_id`` reachable over links of at most
    ``max_distance`` differing bits; ``text_hash`` tells rows with one ``doc_id``
    and different texts apart, and ``component`` tells components apart whose
    least ``doc_id`` is the same or missing. Other columns are ignored. Null and empty
    texts share fingerprint zero and are linked like any other. Repeated rows
    each get a row. A null ``doc_id`` is never a component's id: its row gets
    the least id of its component, or null if no row there has an id.
    An empty table gives an empty result.
    """
    rows = checkpointed(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        fingerprint_column(F.col("text"), shingle_words).alias("fp")))
    prints = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("id")))
    components = connected_components(prints.select("fp"), close_links(prints, max_distance), node="fp")
    members = checkpointed(prints.join(components, "fp"))
    least = checkpointed(members.groupBy("component").agg(F.min("id").alias("component_id")))
    groups = checkpointed(members.join(least, "component").select("fp", "component", "component_id"))
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "text_hash", "component")


@reads("documents")
def document_groups(documents: DataFrame) -> DataFrame:
    """Near-duplicate groups of the whole corpus: three-word shingles, two bits."""
    return near_duplicate_groups(documents, shingle_words=3, max_distance=2).drop("component")
