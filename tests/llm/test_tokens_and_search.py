"""Token alignment, chat formatting and ranked search against brute force."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scholarlake.llm import align, chat, search
from scholarlake.llm.words import byte_of_character

TEXTS = [
    "The house, the garden and the house.", "the  house\n\n the end ", " leading", "tab\tand　wide", "日本語 𝔘 é́",
    "<s> </s> <|endoftext|> <0x41>", "a piece ▁ mark", "a▁b", None, "", " ", "x" * 3000, "the house " * 2000,
    "The house, the garden and the house.", "\u0085 odd\x1cspace \x00",
]


def _documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1.5, "y") for i, t in zip(range(len(texts)) if ids is None else ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string, score double, n_a string").repartition(3)


def _slow_groups(text, a, b):
    """Groups by trying every byte of the text, from the tokenizers' own output for the whole text."""
    letters = byte_of_character()
    data = (" " + text).encode()
    ends = []
    for ids, pieces in ((a.encode(" " + text, add_special_tokens=False).ids, None), (b.encode(text), b)):
        parts = [b"".join([bytes([letters[c]]) for c in a.id_to_token(i)]) if pieces is None
                 else bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                 else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        if b"".join(parts) != data:
            return [], []
        ends.append((ids, [sum(map(len, parts[:n + 1])) for n in range(len(parts))]))
    groups, last = [], 0
    for at in sorted(set(ends[0][1]) & set(ends[1][1])):
        groups.append([[i for i, e in zip(*side) if last < e <= at] for side in ends])
        last = at
    return groups, [(i, j) for i, e in zip(*ends[0]) for j, f in zip(*ends[1]) if e == f]


@pytest.mark.parametrize("remembered", [3, 500_000])
def test_alignment_matches_brute_force(spark, tmp_path, monkeypatch, remembered):
    monkeypatch.setattr(align, "REMEMBERED_WORDS", remembered)
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], align.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], align.PIECE_VOCABULARY))
    texts = [t if t is None or len(t) < 5000 else t[:400] for t in TEXTS]
    want = [_slow_groups(t, a, b) if t else ([], []) for t in texts]
    counts = Counter(pair for _, links in want for pair in links)
    aligned = align.align_tokens(_documents(spark, texts), *align.read_vocabularies())
    written = [";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g) for g, _ in want]
    assert {r["doc_id"]: r["groups"] for r in aligned.collect()} == dict(enumerate(written))
    found = {r["doc_id"]: r for r in align.link_agreement(
        aligned.withColumnRenamed("groups", "groups_sha256"), str(tmp_path / "blocks")).collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(want):
        r = found[i]
        best = [p for p in links if counts[p] == max(n for (_, y), n in counts.items() if y == p[1])]
        assert (r["n_a"], r["n_b"]) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups))
        assert (r["n_groups"], r["n_links"], r["n_best"]) == (len(groups), len(links), len(best))
        assert r["count_sum"] == sum(counts[p] for p in links)


def test_alignment_odd_tables(spark, tmp_path):
    vocabularies = align.read_vocabularies()
    empty = align.align_tokens(_documents(spark, []), *vocabularies)
    assert empty.count() == 0
    rows = align.align_tokens(_documents(spark, ["one two", "one two"], [None, None]), *vocabularies)
    digests = rows.withColumnRenamed("groups", "groups_sha256")
    found = align.link_agreement(digests, str(tmp_path / "blocks")).collect()
    assert len(found) == 2 and {(r["n_links"], r["count_sum"]) for r in found} == {(2, 4)}
    assert align.link_agreement(digests.limit(0), str(tmp_path / "none")).count() == 0


def test_documents_are_counted_in_small_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(align, "BLOCK_LINKS", 5)
    rows = align.align_tokens(_documents(spark, ["one two three"] * 40 + [""]), *align.read_vocabularies())
    found = align.link_agreement(rows.withColumnRenamed("groups", "groups_sha256"), str(tmp_path / "blocks")).collect()
    assert sorted((r["n_links"], r["count_sum"]) for r in found) == [(0, 0)] + [(3, 120)] * 40
    blocks = spark.read.parquet(str(tmp_path / "blocks")).groupBy("block").count()
    assert blocks.agg({"count": "max"}).first()[0] <= 3


# Chat turns made up for the test, with texts that look like marks of the format.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "a <|end|>\n<|assistant|>\n b"), (1, 2, "assistant", "<\\| <|"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "no reply <"), (2, 0, "assistant", "|> é\n"),
    (3, 0, "user", "alone"), (3, 0, "user", "alone"), (None, None, None, "lost"), (None, 1, "assistant", "found"),
    (4, 1, "assistant", "<\\\\| second"), (4, None, "odd|>\n<|role", "first"),
]


@pytest.mark.parametrize("context_chars", [10, 1 << 20])
def test_replies_become_examples(spark, monkeypatch, context_chars):
    monkeypatch.setattr(chat, "CONTEXT_CHARS", context_chars)
    table = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, part int")
    examples = chat.reply_examples(table.repartition(3))
    found = {r["conv_id"]: r for r in chat.formatted_conversations(table).collect()}
    whole = chat.whole_examples(examples).orderBy("conv_id", "part").collect()
    contexts = {}
    for conv in {t[0] for t in TURNS}:
        turns = [(r or "", x or "") for _, _, r, x in sorted(
            (t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))]
        replies = [x for r, x in turns if r == "assistant"]
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len("".join(replies)))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256("".join(replies).encode()).hexdigest()
        contexts[conv] = [(turns[:i], x) for i, (r, x) in enumerate(turns) if r == "assistant"]
    for conv, want in contexts.items():
        rows = [r for r in whole if r["conv_id"] == conv]
        got = [([*chat.read_turns(r["context"] + chat.END)][:-1], chat.unescape(r["reply"])) for r in rows]
        assert got == want and all(r["context"].endswith(chat.opening("assistant")) for r in rows)


def test_examples_hold_their_whole_context(spark):
    # turns made up for the test
    turns = [(1, i, role, f"{role} {i}") for i, role in enumerate(["user", "assistant", "user", "assistant", "user"])]
    rows = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy(
        "part").collect()
    assert [[text for _, text in chat.read_turns(r["text"])] for r in rows] == [
        ["user 0", "assistant 1"], ["user 0", "assistant 1", "user 2", "assistant 3"], ["user 4"]]
    assert [r["text"][r["loss_start"]:r["loss_end"]] for r in rows[:2]] == ["assistant 1", "assistant 3"]


def test_escapes_are_reversible():
    draw = random.Random(6)
    for _ in range(20_000):
        role, text = ("".join(draw.choices("<|\\>ae\n", k=draw.randint(0, 9))) for _ in range(2))
        written = f"{chat.opening(role)}{chat.escape(text)}{chat.END}"
        assert [*chat.read_turns(written * 2)] == [(role, text)] * 2, (role, text)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted_conversations(table).count() == chat.whole_examples(chat.reply_examples(table)).count() == 0


def _slow_ranking(texts, queries, k):
    split = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(
        c.lower() if c < "\x80" else c for c in t or "")) for t in texts]
    filled, total = sum(map(bool, split)), sum(map(len, split))
    counts, out = list(map(Counter, split)), set()
    for item, words in queries.items():
        scores = []
        for doc, found in enumerate(counts):
            length = 100 - 90 + 90 * len(split[doc]) * filled // total
            score = 0
            for word in words & found.keys():
                holding = sum(word in c for c in counts)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding + 1)))
                score += weight * (10 ** 9 * found[word] // (1000 * found[word] + 8 * length))
            scores.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.mark.parametrize("block_words", [5, 1_000_000])
@pytest.mark.parametrize("segment_chars", [3000, 1 << 24])
def test_ranking_matches_every_score(spark, monkeypatch, block_words, segment_chars):
    monkeypatch.setattr(search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(search, "SEGMENT_CHARS", segment_chars)
    draw = random.Random(9)
    words = ["w" * (1 + i % 7) + "abcdefghij"[i % 10] for i in range(60)] + ["é1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.randint(1, 60))).upper() for _ in range(500)]
    texts += texts[:40] + [None, "", "...", "wa " * 20_000, "é1 and É1"]
    queries = {str(i): set(draw.choices(words, k=draw.randint(1, 12))) for i in range(12)}
    rows = [(i, ", ".join(w), 1) for i, w in queries.items()]
    rows += [("0", "unseen", 1), rows[1], (None, "nowhere", 1), ("none", None, 1)]
    queries["0"] = queries["0"] | {"unseen"}
    found = search.best_documents(_documents(spark, texts), spark.createDataFrame(
        rows, "item_id string, text string, rank int"), k=7).collect()
    assert {tuple(r) for r in found} == _slow_ranking(texts, queries, 7)


def test_search_odd_tables(spark):
    queries = spark.createDataFrame([("q", "apple pie")], "item_id string, text string")
    assert search.best_documents(_documents(spark, []), queries).count() == 0
    assert search.best_documents(_documents(spark, ["apple"]), queries.limit(0)).count() == 0
    found = search.best_documents(_documents(spark, ["apple tart", "apple tart", "pear"], [None, 5, 6]), queries)
    assert [(r["rank"], r["doc_id"]) for r in found.orderBy("rank").collect()] == [(1, 5), (2, None)]
