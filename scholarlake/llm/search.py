"""Ranked lexical search for a set of queries over all documents.

Every task turns its documents, some thousand at a time, into impact lists: for
each query term the documents that hold it, the one it adds most to first. The
best-position algorithm reads the lists of a query side by side. Each new
document is looked up in all of them, which gives its score and marks its place
in every list. A document not met yet can at best stand at the first unmarked
place of each list, so reading stops when the impacts there add up to less than
the score of the last document of the answer. That bound is tighter than one
from the places read so far, since look-ups mark places further down.

The queries are sent to all tasks in blocks of bounded size; documents stay
where they are, and each task returns its best few for every query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.llm.words import split_words
from scholarlake.session import reads

# Words of queries searched at once; more of them take several passes.
BLOCK_WORDS = 1_000_000
# Characters of documents whose impact lists are held at once.
SEGMENT_CHARS = 1 << 24
# Places of each list that are read first; every further step reads twice as many.
FIRST_STEP = 32


class ImpactLists:
    """The documents of each term by falling impact, and by number for look-ups."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int):
        """The postings come ordered by term and document."""
        self.doc, self.impact = doc, impact
        self.begin = np.searchsorted(term, np.arange(n_terms + 1))
        order = np.lexsort((-impact, term))
        self.ranked_doc, self.ranked_impact = doc[order], impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold all the ``k`` best; those under ``least`` may be missing."""
        lists = [(a, b) for a, b in zip(self.begin[terms], self.begin[terms + 1]) if a < b]
        marked = [np.zeros(b - a + 1, bool) for a, b in lists]  # the last place stays open
        first_open = [0] * len(lists)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, FIRST_STEP
        while any(depth < b - a for a, b in lists):
            read = np.unique(np.concatenate(
                [self.ranked_doc[a + depth:min(a + depth + step, b)] for a, b in lists]))
            new = np.setdiff1d(read, docs, assume_unique=True)
            score, bound = np.zeros(len(new), np.int64), 0
            for i, (a, b) in enumerate(lists):
                at = a + np.searchsorted(self.doc[a:b], new)
                met = self.doc[np.minimum(at, b - 1)] == new
                score[met] += self.impact[at[met]]
                marked[i][self.place[at[met]] - a] = True
                first_open[i] += int(np.argmin(marked[i][first_open[i]:]))
                if first_open[i] < b - a:
                    bound += int(self.ranked_impact[a + first_open[i]])
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, score])
            depth, step = depth + step, 2 * step
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            if bound < least:
                break
        return docs, scores


def _postings(texts: list[str | None], terms: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """(term, document, occurrences) ordered by term and document, and the words of each text."""
    sizes, found = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        words = split_words(text)
        sizes[i] = len(words)
        found.append(np.array([terms[w] for w in words if w in terms], np.int64) * len(texts) + i)
    code, times = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
    return code // max(1, len(texts)), code % max(1, len(texts)), times, sizes


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of documents with about ``SEGMENT_CHARS`` characters."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size > SEGMENT_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        yield ids, texts


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[str | None, set[bytes]]]]:
    """The distinct terms of each query; rows with the same id are one query."""
    block, size, last = {}, 0, None
    rows = queries.select(F.col("item_id").cast("string"), "text").orderBy("item_id")
    for item, text in rows.toLocalIterator():
        if size >= BLOCK_WORDS and item != last:
            yield list(block.items())
            block, size = {}, 0
        last, found = item, set(split_words(text))
        block.setdefault(item, set()).update(found)
        size += len(found)
    yield list(block.items())


def _statistics(documents: DataFrame, terms) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents that hold each query term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(terms.value), np.int64), 0, 0
        for _, texts in _segments(batches):
            term, _, _, sizes = _postings(texts, terms.value)
            holding += np.bincount(term, minlength=len(holding))
            filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        met = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([-2, -1, *met.tolist()], pa.int64()),
                               "n": pa.array([filled, total, *holding[met].tolist()], pa.int64())})

    rows = documents.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n"))
    found = dict(map(tuple, rows.toLocalIterator()))
    return found.pop(-2, 0), found.pop(-1, 0), found


def _search(documents: DataFrame, block: list[tuple[str | None, set[bytes]]], k: int) -> DataFrame:
    """The best documents of each task for every query of the block."""
    context = documents.sparkSession.sparkContext
    terms = {w: i for i, w in enumerate(sorted(set().union(*(words for _, words in block))))}
    shared = context.broadcast(terms)
    filled, total, holding = _statistics(documents, shared)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(terms))], np.int64)
    queries = context.broadcast([np.array(sorted(terms[w] for w in words), np.int64) for _, words in block])
    names = [name for name, _ in block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries.value]
        for ids, texts in _segments(batches):
            term, doc, times, sizes = _postings(texts, shared.value)
            length = 100 - 90 + 90 * sizes * filled // max(1, total)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            lists = ImpactLists(term, doc, impact, len(shared.value))
            for i, wanted in enumerate(queries.value):
                least = -best[i][-1][0] if len(best[i]) == k else 1
                found, scores = lists.best(wanted, k, least)
                good = np.flatnonzero(scores >= least)
                if len(good) > k:
                    good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
                best[i] = sorted(best[i] + [
                    (-score, ids[d] is None, ids[d] or 0) for d, score in
                    zip(found[good].tolist(), scores[good].tolist())])[:k]
        rows = [(names[i], None if nameless else doc_id, -score)
                for i, found in enumerate(best) for score, nameless, doc_id in found]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.record_batch({
            "item_id": pa.array(columns[0], pa.string()), "doc_id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], pa.int64())})

    return documents.mapInArrow(run, "item_id string, doc_id long, score long")


@reads("documents", "benchmark")
def best_documents(documents: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best: (item_id, rank, doc_id, score).

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A rare term weighs more, repeats in a document add less and less, and terms
    of long documents count less. All arithmetic after the logarithm is in whole
    numbers, so scores are the same on every machine. Equal scores rank by
    document id, a missing id last.

    Documents that hold no term of a query are not returned for it, and a query
    whose terms occur nowhere has no rows. Rows of ``queries`` with the same
    ``item_id``, or without one, are one query. Null and empty texts have no
    terms, very long texts are read whole, repeated rows rank each on their own,
    other columns are ignored, and empty tables give no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in _query_blocks(queries):
        part = _search(rows, block, k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item_id").cast(queries.schema["item_id"].dataType), "rank", "doc_id", "score")
