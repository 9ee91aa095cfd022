"""Find passages of benchmark items in documents.

An item occurs where ``window_words`` of its consecutive words do. That is a
set join with full containment, so one shingle of each window is a sufficient
prefix: shingles are ordered by how rare they are in the whole corpus, and only
the rarest one of a window is looked up. Where it occurs, its place in the
window fixes where the window would start; starts outside the document are
dropped, and the remaining ones are compared word by word.

The benchmark is indexed in blocks of bounded size, each sent to all tasks, so
documents are read in place and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.words import groups_of, split_words
from scholarlake.session import reads

# Words of benchmark text indexed at once; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000
SHINGLE_WORDS = 3
# Words of documents searched at once, and places compared at once.
SEARCH_WORDS = 1 << 17
COMPARE_ROWS = 1 << 18
HITS = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string()))])
HITS_DDL = ("doc_id long, text_hash long, n_words long, "
            "spans array<struct<start: long, end: long>>, items array<string>")


class WindowIndex:
    """The windows of a block of items, found through their rarest shingle."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window_words: int):
        self.size = window_words
        self.ids: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item, words in items:
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in words]
            for at in range(max(1, len(ids) - window_words + 1)):
                owners[tuple(ids[at:at + window_words])].update([] if item is None else [item])
        windows = sorted(owners)
        self.items = [sorted(owners[w]) for w in windows]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.windows = np.zeros((len(windows), window_words), np.int64)
        for row, window in zip(self.windows, windows):
            row[:len(window)] = window
        self.widths = sorted({min(SHINGLE_WORDS, len(w)) for w in windows})

    def encode(self, texts: list[list[bytes]]) -> np.ndarray:
        """Word numbers of texts in a row, each followed by a 0; unknown words are 0."""
        get = self.ids.get
        return np.array([i for words in texts for i in (*[get(w, 0) for w in words], 0)], np.int64)

    def codes(self, ids: np.ndarray, width: int) -> np.ndarray:
        """A number for each shingle of ``width`` words, -1 if it holds an unknown word."""
        n = max(0, len(ids) - width + 1)
        code, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(width):
            part = ids[i:i + n]
            code, known = code * (len(self.ids) + 1) + part, known & (part > 0)
        return np.where(known, code, -1)

    def shingles(self, width: int) -> np.ndarray:
        """All distinct shingles of the windows that are searched at this width."""
        rows = self.windows[np.minimum(self.lengths, SHINGLE_WORDS) == width]
        found = np.unique(self.codes(rows.ravel(), width))
        return found[found >= 0]

    def choose_prefixes(self, counts: dict[tuple[int, int], int]) -> None:
        """Keep for each window its rarest shingle by ``counts`` of (width, code)."""
        self.prefixes = {}
        for width in self.widths:
            rows = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == width)
            best = []
            for row in rows:
                code = self.codes(self.windows[row, :self.lengths[row]], width)
                at = min(range(len(code)), key=lambda i: (counts.get((width, int(code[i])), 0), i))
                best.append((int(code[at]), at, int(row)))
            self.prefixes[width] = np.array(sorted(best), np.int64).reshape(-1, 3).T

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and window numbers of all windows that occur in ``ids``."""
        found = [(np.empty(0, np.int64),) * 2]
        padded = np.concatenate([ids, np.zeros(self.size, np.int64)])
        for width, (prefix, place, window) in self.prefixes.items():
            code = self.codes(ids, width)
            at = np.flatnonzero(code >= 0)
            first, last = (np.searchsorted(prefix, code[at], side) for side in ("left", "right"))
            met = last > first
            at, first, count = at[met], first[met], (last - first)[met]
            parts = np.searchsorted(np.cumsum(count), np.arange(0, count.sum(), COMPARE_ROWS))
            for a, b in zip(parts, [*parts[1:], len(at)]):
                n = count[a:b]
                row = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
                start, row = np.repeat(at[a:b], n) - place[row], window[row]
                inside = (start >= 0) & (start + self.lengths[row] <= len(ids))
                start, row = start[inside], row[inside]
                for i in range(self.size):
                    same = (padded[start + i] == self.windows[row, i]) | (i >= self.lengths[row])
                    start, row = start[same], row[same]
                found.append((start, row))
        return tuple(np.concatenate(x) for x in zip(*found))


def word_groups(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of consecutive texts, some texts at a time, and the place of the first of them.

    Texts are taken out of the column one by one: words take several times the
    room of their text, and workers keep the most that they ever took.
    """
    return groups_of((split_words(text.as_py()) for text in texts), SEARCH_WORDS)


def _shingle_counts(documents: DataFrame, index) -> dict[tuple[int, int], int]:
    """How often each benchmark shingle occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: index.value.shingles(w) for w in index.value.widths}
        totals = {w: np.zeros(len(codes) + 1, np.int64) for w, codes in known.items()}
        for batch in batches:
            for _, group in word_groups(batch["text"]):
                ids = index.value.encode(group)
                for width, codes in known.items():
                    code = index.value.codes(ids, width)
                    code = code[code >= 0]
                    at = np.searchsorted(codes, code)
                    at[codes[np.minimum(at, len(codes) - 1)] != code] = len(codes)
                    totals[width] += np.bincount(at, minlength=len(codes) + 1)
        for width, codes in known.items():
            yield pa.RecordBatch.from_pydict({
                "width": np.full(len(codes), width, np.int32), "code": codes,
                "n": totals[width][:-1]}).filter(pa.array(totals[width][:-1] > 0))

    rows = documents.select("text").mapInArrow(run, "width int, code long, n long")
    summed = rows.groupBy("width", "code").agg(F.sum("n").alias("n"))
    return {(r["width"], r["code"]): r["n"] for r in summed.toLocalIterator()}


def _matches(documents: DataFrame, index) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = range(batch.num_rows)
            spans, items, sizes = [[] for _ in rows], [set() for _ in rows], []
            for first, group in word_groups(batch["text"]):
                sizes += [len(words) for words in group]
                begins = np.cumsum([0, *[len(words) + 1 for words in group]])
                start, window = index.value.search(index.value.encode(group))
                order = np.argsort(start, kind="stable")
                start, window = start[order], window[order]
                doc = np.searchsorted(begins, start, "right") - 1
                end = start - begins[doc] + index.value.lengths[window]
                for d, a, b, w in zip(doc.tolist(), (start - begins[doc]).tolist(), end.tolist(),
                                      window.tolist()):
                    items[first + d].update(index.value.items[w])
                    runs = spans[first + d]
                    if runs and a <= runs[-1]["end"]:
                        runs[-1]["end"] = max(b, runs[-1]["end"])
                    else:
                        runs.append({"start": a, "end": b})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                 pa.array(spans, HITS.field("spans").type),
                 pa.array([sorted(i) for i in items], HITS.field("items").type)], schema=HITS)

    return documents.mapInArrow(run, HITS_DDL)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    for item, text in items.toLocalIterator():
        words = split_words(text)
        if words:
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, *,
                      window_words: int = 10) -> DataFrame:
    """(doc_id, text_hash, n_words, spans, items) for every row of ``documents``.

    ``spans`` are the runs of words covered by occurring windows, as first word
    and the word after the last; ``items`` the ids of the items they belong to,
    sorted as text. An item shorter than a window is one window; one without
    words is never found, and one without an id gives spans, but is not named in
    ``items``. Items that repeat count once. A
    null or empty text has no words and no hits, an empty benchmark gives no
    hits, and other columns are ignored. Repeated rows each get a row. If the
    benchmark takes several passes, spans of different passes may overlap.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    passes = []
    for block in _blocks(benchmark):
        index = WindowIndex(block, window_words)
        counts = _shingle_counts(rows, rows.sparkSession.sparkContext.broadcast(index))
        index.choose_prefixes(counts)
        passes.append(_matches(rows, rows.sparkSession.sparkContext.broadcast(index)))
    found = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            found = found.unionByName(more)
        # Repeated rows have the same findings: they meet in one group and part again after it.
        found = found.groupBy("doc_id", "text_hash", "n_words").agg(
            F.flatten(F.collect_set("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            (F.count(F.lit(1)) / len(passes)).cast("int").alias("copies")
        ).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return found.select("doc_id", "text_hash", "n_words", "spans", "items")


def covered(spans: str) -> Column:
    """Words covered by possibly overlapping spans."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], span["end"]).alias("end")),
        lambda seen: seen["n"])


@reads("documents", "benchmark")
def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words and items of the benchmark in each document of the whole corpus."""
    n_hit = covered("spans")
    return benchmark_matches(documents, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
