"""Remove text that occurs earlier in the corpus, as a suffix array would find it.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier.
Sorting a suffix for every byte of the corpus would do, but most suffixes agree
about their neighbours, so they are sorted in runs:

1. Each start of a ``length``-byte string chooses an anchor: the string of
   ``ANCHOR`` bytes in it with the least hash. Equal strings choose equal
   anchors, and neighbouring starts mostly share one. A run of starts with one
   anchor is one suffix record, led by two tokens: the hashes of the anchor and
   of the whole run. Equal runs after the first are repeated throughout.
2. Where different runs share an anchor, strings of ``length`` bytes may still
   repeat in part. Those runs alone are taken apart, one record for each start.

Both passes sort the records of all tasks in the same way: splitters sampled
from the records cut their order into ranges, each range is sorted in one task
by multikey quicksort, and neighbours are compared. The splitters are whole
records, so a string that fills a third of the corpus is cut into many ranges;
the record before each cut goes to both sides, for the comparison across it.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.session import checkpointed, reads

LENGTH = 100
ANCHOR = 48
# Documents, at least, whose records choose the splitters, and records drawn for each range.
SAMPLE_DOCUMENTS = 4000
SAMPLE_PER_RANGE = 10
# One in so many records of these documents is drawn.
DRAWN = 16
# Records a range should hold at most, and records a task deals out at a time.
RANGE_RECORDS = 2_000_000
DEAL_RECORDS = 1_000_000
# Bytes of text scanned at once.
SCAN_BYTES = 1 << 20

FIELDS = {"anchor": "<u8", "whole": "<u8", "doc": "<i8", "start": "<u4", "n": "<u1"}
RECORDS_DDL = "range int, " + ", ".join(f"{name} binary" for name in FIELDS)
Records = dict[str, np.ndarray]
_MULTIPLIER = 0x9E3779B97F4A7C15
_U = np.uint64


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values for bytes, and the powers of the hash's base and its inverse."""
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=_U)
    powers = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        factors = np.full(size, base, _U)
        factors[0] = 1
        powers.append(np.multiply.accumulate(factors))
    return values, *powers


class Text:
    """Texts in a row, with the hash of any part in constant time."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.size, self.ends = len(data), np.cumsum(sizes)
        self.begins = self.ends - sizes
        values, powers, self.inverse = _powers(1 << max(21, self.size.bit_length()))
        self.sums = np.zeros(self.size + 1, _U)
        np.cumsum(values[data] * powers[:self.size], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def runs(texts: list[bytes], docs: np.ndarray) -> Records:
    """One record for each run of starts that share an anchor; short texts have none."""
    text = Text(texts)
    n = text.size - ANCHOR + 1
    if text.size < LENGTH:
        return {name: np.empty(0, kind) for name, kind in FIELDS.items()}
    grams = (text.sums[ANCHOR:] - text.sums[:n]) * text.inverse[:n]
    # The upper half orders anchors by content, the lower half makes the leftmost win.
    least = (grams * _U(0xD6E8FEB86659FD93)) >> _U(32) << _U(32) | np.arange(n, dtype=_U)
    width, span = LENGTH - ANCHOR + 1, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    anchor = (least & _U(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(anchor) + 1, np.int8)
    long = text.ends - text.begins >= LENGTH
    np.add.at(change, text.begins[long], 1)
    np.add.at(change, text.ends[long] - LENGTH + 1, -1)
    anchor[np.cumsum(change[:-1]) == 0] = -1  # strings that would cross into the next text
    begin = np.flatnonzero(np.diff(anchor, prepend=-2))
    end = np.append(begin[1:], len(anchor))
    begin, end = begin[anchor[begin] >= 0], end[anchor[begin] >= 0]
    owner = np.searchsorted(text.ends, begin, "right")
    return {"anchor": grams[anchor[begin]], "whole": text.hashes(begin, end - 1 + LENGTH),
            "doc": docs[owner], "start": (begin - text.begins[owner]).astype("<u4"),
            "n": (end - begin).astype("<u1")}


def starts(texts: list[bytes], docs: np.ndarray, marks: list[np.ndarray]) -> Records:
    """One record for each start in the runs given for each text by (start, n).

    All starts of a run share its anchor, but its hash is not needed again: the
    two tokens are hashes of the two halves of the string.
    """
    text = Text(texts)
    counts = np.array([len(m) for m in marks], np.int64)
    every = np.concatenate(marks)
    begin = (every >> 8) + np.repeat(text.begins, counts)
    n = every & 255
    at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
    owner = np.repeat(np.repeat(np.arange(len(texts)), counts), n)
    half = at + LENGTH // 2
    return {"anchor": text.hashes(at, half), "whole": text.hashes(half, at + LENGTH),
            "doc": docs[owner], "start": (at - text.begins[owner]).astype("<u4"),
            "n": np.ones(len(at), "<u1")}


def _joined(parts: list[Records]) -> Records:
    return {f: np.concatenate([np.empty(0, kind), *(p[f] for p in parts)]).astype(kind, copy=False)
            for f, kind in FIELDS.items()}


def multikey_order(records: Records) -> np.ndarray:
    """The records' order by anchor, whole, doc and start.

    Multikey quicksort: all records are sorted by the first key, and only those
    that tie go on to the next.
    """
    order = np.argsort(records["anchor"], kind="stable")
    key = records["anchor"][order]
    group = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    for name in ("whole", "doc", "start"):
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = group[1:] == group[:-1]
        tied = np.flatnonzero(same[1:] | same[:-1])
        key = records[name][order[tied]]
        better = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][better], key[better]
        change = np.zeros(len(order), np.int64)
        change[1:] = group[1:] != group[:-1]
        inner = np.zeros(len(tied), bool)
        inner[1:] = key[1:] != key[:-1]
        change[tied] |= inner
        group = np.cumsum(change)
    return order


def _before(records: Records, cut: tuple) -> np.ndarray:
    """Which records come before one given record."""
    less, equal = np.zeros(len(records["doc"]), bool), np.ones(len(records["doc"]), bool)
    for name, value in zip(("anchor", "whole", "doc", "start"), cut):
        less |= equal & (records[name] < value)
        equal &= records[name] == value
    return less


def deal(records: Records, cuts: list[tuple]) -> Iterator[tuple[int, Records]]:
    """Sorted records by range, each range led by the record before its cut.

    That record goes along with ``n`` 0, and only if its tokens are those of the cut.
    """
    ends = []
    for cut in cuts:
        low = np.searchsorted(records["anchor"], _U(cut[0]), "left")
        high = np.searchsorted(records["anchor"], _U(cut[0]), "right")
        tied = {f: records[f][low:high] for f in FIELDS}
        ends.append(int(low + _before(tied, cut).sum()))
    for i, (begin, end) in enumerate(zip([0, *ends], [*ends, len(records["doc"])])):
        part = {f: records[f][begin:end] for f in FIELDS}
        if i and begin and tuple(int(records[f][begin - 1]) for f in ("anchor", "whole")) == cuts[i - 1][:2]:
            ghost = {f: records[f][begin - 1:begin] for f in FIELDS} | {"n": np.zeros(1, "<u1")}
            part = _joined([ghost, part])
        if len(part["doc"]):
            yield i, part


def compare(records: Records, cuts: set[int]) -> tuple[Records, Records]:
    """The records that repeat an earlier one, and those that may do so in part.

    Of records with an anchor in common, the first of each kind may repeat in part
    if there are several kinds; ``cuts`` are anchors whose records may lie in
    other ranges too, and count as having several.
    """
    order = multikey_order(records)
    records = {f: records[f][order] for f in FIELDS}
    new = np.ones(len(order), bool)
    new[1:] = records["anchor"][1:] != records["anchor"][:-1]
    kind = new.copy()
    kind[1:] |= records["whole"][1:] != records["whole"][:-1]
    group = np.cumsum(new) - 1
    several = np.bincount(group, weights=kind) > 1
    several[group[np.isin(records["anchor"], np.array(sorted(cuts), _U))]] = True
    real = records["n"] > 0
    return tuple({f: records[f][rows] for f in FIELDS}
                 for rows in (~kind & real, kind & real & several[group]))


def _text_groups(texts: list[bytes | None]) -> Iterator[slice]:
    size = first = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= SCAN_BYTES or i == len(texts) - 1:
            yield slice(first, i + 1)
            size, first = 0, i + 1


def pack(name: str, values: np.ndarray) -> bytes:
    """One field of records as bytes that compress well in a shuffle.

    Documents are written as steps from the one before. Of every field come the
    first bytes of all numbers, then the second bytes, and so on, so that the
    upper ones, mostly zero, lie together.
    """
    if name == "doc":
        values = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(name: str, data: pa.Buffer) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    kind = np.dtype(FIELDS[name])
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values) if name == "doc" else values


def _binary_row(part: Records, number: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int32()), *(pa.array([pack(f, part[f])], pa.binary()) for f in FIELDS)],
        names=["range", *FIELDS])


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Records:
    return _joined([{f: unpack(f, batch[f][i].as_buffer()) for f in FIELDS}
                    for batch in batches for i in range(batch.num_rows)])


def repeated(texts: DataFrame, make: Callable[[pa.RecordBatch, slice], Records],
             sample: DataFrame, share: float, flag_parts: bool) -> DataFrame:
    """(doc, start, n, whole_run) of the repeated records that ``make`` finds in ``texts``.

    ``sample`` holds about ``share`` of the rows, few enough to choose splitters.
    With ``flag_parts``, runs that may repeat in part are returned as well.
    """
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for batch in batches:
            for rows in _text_groups(batch["data"].to_pylist()):
                with np.errstate(over="ignore"):
                    yield make(batch, rows)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(11)
        for part in records(batches):
            n = len(part["doc"])
            chosen = np.flatnonzero(chance.random(n) < 1 / DRAWN)
            yield pa.RecordBatch.from_pydict(
                {f: part[f][chosen].astype(np.int64) if f != "n" else part[f][chosen].astype(np.int32)
                 for f in FIELDS})

    drawn = sample.mapInArrow(draw, "anchor long, whole long, doc long, start long, n int").toPandas()
    keys = {f: drawn[f].to_numpy().astype(kind) for f, kind in FIELDS.items()}
    ranges = max(least, int(DRAWN * len(drawn) / share) // RANGE_RECORDS)
    order = multikey_order(keys)
    places = np.unique(np.arange(1, ranges) * len(order) // ranges) if len(order) else []
    cuts = sorted({tuple(int(keys[f][order[p]]) for f in ("anchor", "whole", "doc", "start"))
                   for p in places})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in records(batches):
            held.append(part)
            size += len(part["doc"])
            if size >= DEAL_RECORDS:
                yield from sent(held)
                held, size = [], 0
        yield from sent(held)

    def sent(held: list[Records]) -> Iterator[pa.RecordBatch]:
        whole = _joined(held)
        order = multikey_order(whole)
        for number, part in deal({f: whole[f][order] for f in FIELDS}, cuts):
            # back in the order of the text, in which neighbours differ least
            order_in_text = np.lexsort((part["start"], part["doc"]))
            yield _binary_row({f: part[f][order_in_text] for f in FIELDS}, number)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _read_rows(batches)
        again, parts = compare(whole, {cut[0] for cut in cuts})
        for found, certain in ((again, True), (parts, False)):
            if certain or flag_parts:
                for at in range(0, len(found["doc"]), 1 << 16):
                    rows = slice(at, at + (1 << 16))
                    yield pa.RecordBatch.from_pydict({
                        "doc": found["doc"][rows],
                        "mark": found["start"][rows].astype(np.int64) << 8 | found["n"][rows],
                        "certain": np.full(len(found["doc"][rows]), certain)})

    return texts.mapInArrow(send, RECORDS_DDL).repartitionById(
        len(cuts) + 1, F.col("range")).mapInArrow(receive, "doc long, mark long, certain boolean")


def _marks(column: str, certain: bool) -> Column:
    return F.collect_list(F.when(F.col("certain") == certain, F.col("mark"))).alias(column)


def _keep(data: bytes, marks: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without the strings that start in marked runs, and the cuts made."""
    if not len(marks):
        return data, 0
    begin, end = marks >> 8, (marks >> 8) + (marks & 255) - 1 + LENGTH
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    first = np.ones(len(begin), bool)
    first[1:] = begin[1:] > end[:-1]
    last = np.append(first[1:], True)
    begin, end = begin[first].tolist(), end[last].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)])), len(begin)


def sample_share(n_texts: int) -> float:
    """The share of documents to draw records from, so that every range has its ``SAMPLE_PER_RANGE``."""
    return min(1.0, max(SAMPLE_DOCUMENTS / max(1, n_texts), DRAWN * SAMPLE_PER_RANGE / RANGE_RECORDS))


def _numbered(documents: DataFrame) -> DataFrame:
    """(doc_id, doc, data): every row with a number of its own, rising with the id.

    That is the id itself where no two rows share one. Otherwise the rows are
    sorted by id and text and numbered.
    """
    least_id = np.iinfo(np.int64).min
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    texts = rows.select("doc_id", F.coalesce("doc_id", F.lit(least_id)).alias("doc"), "data")
    if texts.groupBy("doc").count().where("count > 1").isEmpty():
        return texts
    order = [F.col("doc_id"), F.xxhash64("data")]
    return checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "doc_id", F.monotonically_increasing_id().alias("doc"), "data"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) for every document; ``kept`` is what is left, as bytes.

    Documents count in the order of ``doc_id``, a missing one being the least;
    rows that share an id count one after the other, so the first of equal texts
    stays. Strings are judged
    on the input, not on what is left, and never cross documents. Null and empty
    texts keep nothing, texts below ``LENGTH`` bytes keep everything. A string's
    equality is decided on 128 bits of hashes. Other columns are ignored, and
    an empty table gives an empty result.
    """
    texts = _numbered(documents)
    n_texts = texts.count()
    share = sample_share(n_texts)

    def whole_runs(batch: pa.RecordBatch, rows: slice) -> Records:
        return runs(batch["data"].to_pylist()[rows], batch["doc"].to_numpy()[rows])

    def single_starts(batch: pa.RecordBatch, rows: slice) -> Records:
        return starts(batch["data"].to_pylist()[rows], batch["doc"].to_numpy()[rows],
                      [np.array(m or [], np.int64) for m in batch["parts"].to_pylist()[rows]])

    first = repeated(texts, whole_runs, texts.sample(share, seed=3), share, flag_parts=True)
    marks = checkpointed(first.groupBy("doc").agg(_marks("again", True), _marks("parts", False)))
    joined = texts.join(marks, "doc", "left")
    few = marks.sample(share, seed=5).where(F.size("parts") > 0).limit(2 * math.ceil(share * n_texts))
    second = repeated(joined, single_starts, texts.join(F.broadcast(few), "doc"), share,
                      flag_parts=False).groupBy("doc").agg(F.collect_list("mark").alias("more"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for data, again, more in zip(*(batch[c].to_pylist() for c in ("data", "again", "more"))):
                left, n = _keep(data, np.array([*(again or []), *(more or [])], np.int64))
                kept.append(left)
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(d) for d in batch["data"].to_pylist()], pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_spans", "kept"])

    return joined.join(second, "doc", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_spans long, kept binary")


@reads("documents")
def repeated_passages(documents: DataFrame) -> DataFrame:
    """How much of each document of the corpus occurred before, and a digest of the rest."""
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
