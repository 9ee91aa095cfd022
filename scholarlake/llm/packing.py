"""Tokenize documents and pack them into training sequences.

Bounded-space online best fit: documents are placed as they are read, each in
the open sequence where it leaves the least room. A fixed number of sequences
is open at a time; when another is needed, the fullest closes. Open sequences
are found through a bit set of their free space, so a placement takes a few
operations whatever their number. Every input partition packs its own
documents: nothing is shuffled, and a lost task repeats the same placements.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarlake.llm.words import byte_of_character
from scholarlake.session import read_table

VOCABULARY = "word_bpe_49k.json"
# Words whose ids a worker remembers; of twice as many, those not seen lately are forgotten.
REMEMBERED_WORDS = 400_000
MARKS = ".,;:!?"
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECES_DDL = ("doc_id long, piece int, start long, length long, ids binary, sequence_id long, "
              "offset long")


class OpenSequences:
    """Sequences with free space, at most ``limit`` of them."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.count = self.begun = 0
        self.spaces = 0  # bit f is set while a sequence with f free places is open
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def _fullest(self, at_least: int) -> int:
        fitting = self.spaces >> at_least
        return at_least + (fitting & -fitting).bit_length() - 1 if fitting else -1

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens, and where they start in it."""
        space = self._fullest(length)
        if space >= 0:
            sequence = self._take(space)
        else:
            sequence, space = self.begun, self.capacity
            self.begun += 1
            if length < self.capacity and self.count == self.limit:
                self._take(self._fullest(0))
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def is_one_piece(word: str) -> bool:
    """Whether the tokenizer neither changes nor splits ``word`` before it looks for tokens."""
    return word.isalpha() and word.islower() and (word.isascii() or unicodedata.is_normalized("NFC", word))


def split_marks(word: str) -> tuple[str, str]:
    """A word of letters, in lower case, and the marks after it, which are tokens of their own.

    Words that are not letters and marks alone stay whole, and so do those that
    the tokenizer would write in other letters.
    """
    stem = word.rstrip(MARKS)
    folded = stem.lower() if stem.isascii() else stem
    return (folded, word[len(stem):]) if is_one_piece(folded) else (word, "")


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: str):
    """A function from texts to their ids as bytes, four bytes an id.

    The vocabulary drops white space and never joins tokens across it, so a
    text's ids are those of its words in a row. Most words repeat: their ids
    are remembered, and only new words go through the tokenizer. It ignores
    case, so a word is new only if it was not met in another case or before
    other marks either.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    model = tokenizer.model  # finds the tokens of one piece, whose bytes are written as letters
    letters = {byte: character for character, byte in byte_of_character().items()}
    recent: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def learn(words: set[str]) -> None:
        nonlocal recent, older
        if len(recent) > REMEMBERED_WORDS:
            recent, older = {}, recent
        parts, new = {}, set()
        for word in words:
            if word in older:
                recent[word] = older[word]
            elif word not in recent:
                parts[word] = stem, marks = split_marks(word)
                new.update(part for part in (stem, marks) if part not in recent)
        for part in filter(is_one_piece, new):
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(letters)
            recent[part] = array("I", [token.id for token in model.tokenize(spelled)]).tobytes()
        new = [part for part in new if part not in recent]
        for part, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            recent[part] = array("I", found.ids).tobytes()
        for word, (stem, marks) in parts.items():
            recent[word] = recent[stem] + recent[marks]

    def encode(texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            try:
                yield b"".join([recent[w] for w in words])
            except KeyError:
                learn(set(words))
                yield b"".join([recent[w] for w in words])

    return encode


def pack(documents: DataFrame, vocabulary: str, *, capacity: int = 2048,
         open_sequences: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: its ids, and its place in a sequence of at most ``capacity``.

    ``vocabulary`` is the text of a tokenizer file whose tokens never cross white
    space. A document is its ids and ``end_id``; only longer ones are cut, into
    pieces of ``capacity`` tokens and a last one of what is left. ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit numbers. ``sequence_id`` is
    unique in the table, and the pieces of a sequence follow one another from
    ``offset`` 0 without gaps. A null or empty text is ``end_id`` alone. Repeated
    rows and null ``doc_id`` are packed like any other, other columns are
    ignored, and an empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, bins = _encoder(vocabulary), OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                total = len(ids) // 4
                for piece, start in enumerate(range(0, total, capacity)):
                    length = min(capacity, total - start)
                    sequence, offset = bins.place(length)
                    rows.append((doc_id, piece, start, length, ids[4 * start:4 * (start + length)],
                                 first + sequence, offset))
                size += len(ids)
                if size > 1 << 24:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(PIECES)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES_DDL)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus into sequences of 2048 tokens, with a checksum of each piece.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the environment
    variable TOKENIZER_DIR.
    """
    return piece_checksums(pack(read_table(spark, root, "documents"), read_vocabulary(tokenizer_dir)))


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file's text, read once where the job starts and sent to its tasks."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of the ids in place of the ids."""
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
