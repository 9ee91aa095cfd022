"""Line up the tokens that two tokenizers make of the same text.

Each tokenizer's tokens end at certain bytes. Two dictionaries lead from these
ends to token numbers; the ends that both hold cut the two id lists into groups
that spell the same bytes, and the last tokens of a group are linked.

Neither vocabulary has a token that goes on past a word into the space before
the next one, so both end a token there: texts are aligned word by word, and a
worker remembers the words it has seen.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, compress, count
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scholarlake.llm.words import byte_of_character
from scholarlake.session import new_job_dir, read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Words whose alignment a worker remembers; beyond them it keeps the third it met first, with most frequent ones.
REMEMBERED_WORDS = 400_000
# Documents whose new words are aligned together.
DOCUMENTS = 500
# Bytes of groups that leave a worker at once.
BATCH_BYTES = 1 << 24
# Links of documents that are counted together: what a task holds at once.
BLOCK_LINKS = 1 << 19
WORD_START = re.compile(r"(?<=\S)(?= )")

LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())]))
ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("n_groups", pa.int64()), ("groups", pa.string()), ("links", LINKS)])
ALIGNED_DDL = ("doc_id long, n_a long, n_b long, n_groups long, groups string, "
               "links array<struct<a: int, b: int, times: long>>")


def cut_together(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes where tokens of both kinds end, and the numbers of tokens up to there."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    in_a, in_b = np.zeros((2, max(a_ends[-1], b_ends[-1]) + 1), bool)
    in_a[a_ends] = in_b[b_ends] = True
    a_cut, b_cut = np.flatnonzero(in_b[a_ends]), np.flatnonzero(in_a[b_ends])
    return a_ends[a_cut], a_cut + 1, b_cut + 1


class Decimals:
    """Writes lists of ids as text, all at once."""

    def __init__(self, size: int):
        width = len(str(size))
        self.digits = np.array([f"{i:>{width}}".encode() for i in range(size)]).view(np.uint8).reshape(size, width)
        self.lengths = (self.digits != ord(" ")).sum(axis=1)

    def groups(self, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> tuple[str, np.ndarray]:
        """``a1,a2|b1;a3|b2,b3;`` for ids cut into groups, and where each group ends in it."""
        a_at = np.arange(len(a)) + np.repeat(np.concatenate([[0], b_cut[:-1]]), np.diff(a_cut, prepend=0))
        b_at = np.arange(len(b)) + np.repeat(a_cut, np.diff(b_cut, prepend=0))
        ids = np.empty(len(a) + len(b), np.int64)
        ids[a_at], ids[b_at] = a, b
        text = np.full((len(ids), self.digits.shape[1] + 1), ord(","), np.uint8)
        text[:, :-1] = self.digits[ids]
        text[a_at[a_cut - 1], -1], text[b_at[b_cut - 1], -1] = ord("|"), ord(";")
        return text[text != ord(" ")].tobytes().decode(), np.cumsum(self.lengths[ids] + 1)[b_at[b_cut - 1]]


class WordAligner:
    """Aligns texts word by word.

    Of every remembered word it holds the numbers of tokens and groups, the
    groups as text, and the linked id pairs, one for each group.
    """

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.space = self.b.piece_to_id("▁")
        characters = byte_of_character()
        added = {t["id"] for t in json.loads(byte_vocabulary)["added_tokens"]}
        self.a_bytes = {i: t.encode() if i in added else bytes(characters[c] for c in t)
                        for t, i in self.a.get_vocab().items()}
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.a_sizes = np.array([len(self.a_bytes[i]) for i in range(len(self.a_bytes))], np.int64)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        self.decimals = Decimals(max(len(self.a_sizes), len(self.b_sizes)))
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: the tokens do not spell the word
        self.counts = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups, and where the pairs begin
        self.pairs = np.zeros(0, np.int64)

    def _forget(self, kept: int) -> None:
        """Drop all but the first ``kept`` words."""
        self.numbers = {word: number for word, number in self.numbers.items() if number < kept}
        self.pairs = self.pairs[:self.counts[kept, 3]].copy()
        self.groups, self.counts = self.groups[:kept], self.counts[:kept].copy()

    def _tokens(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [found.ids for found in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = self.b.encode([word[1:] for word in words], num_threads=1)
        return a, [ids or [self.space] for ids in b]  # a space alone ends some texts

    def _spelled(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether the tokens of both kinds spell the words byte by byte."""
        return "".join(words).encode() == b"".join([self.a_bytes[i] for i in chain.from_iterable(a)]) == b"".join(
            [self.b_bytes[i] for i in chain.from_iterable(b)])

    def _learn(self, words: list[str]) -> None:
        """Align new words, all of them as one text."""
        both = self._tokens(words)
        if not self._spelled(words, *both):
            known = [self._spelled([w], [a], [b]) for w, a, b in zip(words, *both)]
            for word in compress(words, map(not_, known)):
                self.numbers[word] = len(self.groups)
                self.groups.append(None)
            self.counts = np.concatenate(
                [self.counts, np.full((known.count(False), 4), [0, 0, 0, len(self.pairs)])])
            words, *both = (list(compress(x, known)) for x in (words, *both))
        if not words:
            return
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in both)
        ends, a_cut, b_cut = cut_together(self.a_sizes[a_ids], self.b_sizes[b_ids])
        word_ends = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in words])) + 1
        text, group_ends = self.decimals.groups(a_ids, b_ids, a_cut, b_cut)
        text_ends = group_ends[word_ends - 1].tolist()
        self.numbers.update(zip(words, count(len(self.groups))))
        self.groups += [text[i:j - 1] for i, j in zip([0, *text_ends], text_ends)]
        sizes = np.diff(word_ends, prepend=0)
        self.counts = np.concatenate([self.counts, np.stack([
            *([len(ids) for ids in side] for side in both), sizes, len(self.pairs) + word_ends - sizes], axis=1)])
        self.pairs = np.concatenate([self.pairs, a_ids[a_cut - 1] << 32 | b_ids[b_cut - 1]])

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The words of each text, all of them known afterwards."""
        split = [WORD_START.split(" " + text) if text else [] for text in texts]
        if new := set().union(*split).difference(self.numbers):
            if len(self.numbers) > REMEMBERED_WORDS:
                self._forget(REMEMBERED_WORDS // 3)
                new = set().union(*split).difference(self.numbers)
            self._learn(list(new))
        return split

    def align(self, words: list[str]) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both kinds, groups, groups as text, linked pairs and how often each occurs."""
        numbers = list(map(self.numbers.__getitem__, words))
        groups = list(map(self.groups.__getitem__, numbers))
        if not words or None in groups:
            return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        n_a, n_b, n_groups, first = self.counts[numbers].T
        ends = np.cumsum(n_groups)
        at = np.repeat(first - ends + n_groups, n_groups) + np.arange(ends[-1])
        return int(n_a.sum()), int(n_b.sum()), int(ends[-1]), ";".join(groups), *np.unique(
            self.pairs[at], return_counts=True)


@functools.lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> WordAligner:
    return WordAligner(byte_vocabulary, piece_model)


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """One row per document: how its tokens in two vocabularies line up.

    The first vocabulary (the text of a tokenizer file of byte-level pairs)
    encodes a space and the text, the second (a model of pieces) the text, to
    which it adds a space itself. ``groups`` lists the ids that spell the same
    bytes, as ``a1,a2|b1;a3|b2,b3``; ``links`` the id pairs that end together
    and how often they do in this document. Strings of special tokens in a text
    are plain text. A null or empty text, and one that a vocabulary cannot spell
    byte by byte, has no tokens and no groups. Repeated rows and null ids are
    aligned like any other, very long texts as a whole, other columns are
    ignored, and an empty table gives no rows.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * 7
        sizes = [len(pairs) for pairs in columns[5]]
        pairs, times = (np.concatenate([np.empty(0, np.int64), *c]) for c in columns[5:])
        links = pa.StructArray.from_arrays(
            [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
             pa.array(times)], fields=list(LINKS.value_type))
        offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, f.type) for c, f in zip(columns[:5], ALIGNED)),
             pa.ListArray.from_arrays(offsets, links, type=LINKS)], schema=ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = _aligner(byte_vocabulary, piece_model)
        for batch in batches:
            rows, size = [], 0
            for start in range(0, len(batch), DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                for doc_id, words in zip(part["doc_id"].to_pylist(), aligner.split(part["text"].to_pylist())):
                    rows.append((doc_id, *aligner.align(words)))
                    size += len(rows[-1][4]) + 16 * len(rows[-1][5])
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            yield batch_of(rows)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED_DDL)


COUNTED = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
COUNTED_DDL = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
BLOCKS_DDL = (f"{COUNTED_DDL}, block long, place array<int>, times array<long>, "
              "pairs array<struct<a: int, b: int, times: long>>")


def _in_blocks(aligned: DataFrame) -> DataFrame:
    """Documents in blocks whose first row lists each linked pair once; ``place`` points into the list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            full = np.cumsum(batch["links"].value_lengths().to_numpy(zero_copy_only=False)) // BLOCK_LINKS
            starts = np.flatnonzero(np.diff(full, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                docs = batch.slice(start, end - start)
                a, b, times = (x.to_numpy(zero_copy_only=False) for x in docs["links"].flatten().flatten())
                pairs, place = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
                total = np.bincount(place, times, len(pairs)).astype(np.int64)
                ends = pa.array(np.cumsum([0, *docs["links"].value_lengths().to_pylist()]), pa.int32())
                listed = pa.StructArray.from_arrays(
                    [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                     pa.array(total)], fields=list(LINKS.value_type))
                yield pa.record_batch({
                    **{c: docs[c] for c in COUNTED}, "block": pa.array(np.full(len(docs), block)),
                    "place": pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32))),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times)),
                    "pairs": pa.ListArray.from_arrays([0, *[len(pairs)] * len(docs)], listed)})
                block += 1

    return aligned.select(*COUNTED, "links").mapInArrow(run, BLOCKS_DDL)


def _sum_links(docs: pa.Table, known: pa.Table) -> pa.Table:
    """The links of a block's documents, from what is known of the block's pairs."""
    columns = {c: docs[c] for c in COUNTED}
    sums = np.zeros((3, len(docs)), np.int64)
    if len(docs) and len(known):
        at = known["place"].to_numpy()
        n, best = np.zeros((2, at.max() + 1), np.int64)
        n[at], best[at] = known["n"].to_numpy(), known["best"].to_numpy()
        place, times = (np.concatenate([x.flatten().to_numpy() for x in docs[c].chunks]) for c in ("place", "times"))
        ends = np.cumsum([0, *chain.from_iterable(x.value_lengths().to_pylist() for x in docs["place"].chunks)])
        for total, each in zip(sums, (times, times * best[place], times * n[place])):
            total[:] = np.diff(np.concatenate([[0], np.cumsum(each)])[ends])
    return pa.table(columns | dict(zip(("n_links", "n_best", "count_sum"), map(pa.array, sums))))


def link_agreement(aligned: DataFrame, folder: str) -> DataFrame:
    """How usual the links of each document are in the whole corpus.

    ``aligned`` has the columns of ``align_tokens`` but ``groups``, and
    ``groups_sha256``. A pair's count is the number of its links in all
    documents. ``n_links`` are a document's links, ``count_sum`` the counts of
    their pairs, and ``n_best`` the links whose pair has the highest count among
    the pairs of its second id. Counts come to the documents by block, in which
    a pair stands once however many documents hold it. A task holds one block at
    a time, however large the corpus is. The blocks are written to ``folder``, a
    new one.
    """
    spark = aligned.sparkSession
    _in_blocks(aligned).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("times").alias("n"))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    known = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of"), "place", "n", "best")
    return blocks.drop("pairs").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        _sum_links, f"{COUNTED_DDL}, n_links long, n_best long, count_sum long")


def read_vocabularies(tokenizer_dir: str | None = None) -> tuple[str, bytes]:
    """Both vocabulary files, read once where the job starts and sent to its tasks."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as first, \
            open(os.path.join(folder, PIECE_VOCABULARY), "rb") as second:
        return first.read(), second.read()


def aligned_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the whole corpus and tell how usual each document's links are.

    ``tokenizer_dir`` holds the vocabulary files and defaults to the environment
    variable TOKENIZER_DIR. ``groups_sha256`` is a digest of the groups, empty
    for a document without tokens. Links are written before they are counted, so
    a worker aligns or counts, but never holds the memory of both.
    """
    aligned = align_tokens(read_table(spark, root, "documents"), *read_vocabularies(tokenizer_dir))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    folder = new_job_dir(spark, "aligned")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links").write.parquet(
        f"{folder}/documents")
    return link_agreement(spark.read.parquet(f"{folder}/documents"), f"{folder}/blocks").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
