"""Duplicate removal and packing against brute force, on small tables the tests build."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from scholarlake.llm import exact, packing, repeats, simhash

SCHEMA = "doc_id long, text string, lang string, keep_id string, score string"


def _table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use for their results."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "x", "y") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, odd ones."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    found = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    found += [f"{t[:50]} {passage}\n{t[50:]}" for t in found[:15]]
    found += [t + " end" for t in found[20:30]] + found[:10] + ["ab" * 400, "ab" * 300, "x" * 100, "x" * 99]
    return found + [None, "", "  \n ", "One", "ONE", "one two", "word " * 5000]


def _slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_duplicates_match_all_pairs(spark, texts, distance):
    prints = [_slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicate_groups(_table(spark, texts), max_distance=distance).collect()
    assert {(r[0], r[1], r[2]) for r in found} == {
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_near_duplicates_odd_tables(spark):
    assert simhash.near_duplicate_groups(_table(spark, [])).count() == 0
    found = simhash.near_duplicate_groups(_table(spark, ["a b c"] * 3, [None, 7, 7])).collect()
    assert [r["component_id"] for r in found] == [7, 7, 7]


def test_exact_copies(spark, texts):
    found = {r["doc_id"]: r for r in exact.exact_duplicates(_table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (same[-1], len(same), i == same[-1])
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_copies_odd_tables(spark):
    assert exact.exact_duplicates(_table(spark, [])).count() == 0
    found = exact.exact_duplicates(_table(spark, ["a", "a", "b"], [None, 4, None])).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in found} == {
        (None, 4, False), (4, 4, True), (None, None, True)}


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype("<u8")
    levels = exact.build_levels(digests)
    assert sorted(exact.find_slots(levels, digests)) == list(range(5000))


def test_repeated_passages_match_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in repeats.remove_repeats(_table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for at in range(len(data) - repeats.LENGTH + 1):
            part = data[at:at + repeats.LENGTH]
            if part in seen:
                gone[at:at + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(part)
        assert bytes(found[i]["kept"]) == bytes(c for c, g in zip(data, gone) if not g), i
        assert found[i]["n_spans"] == len([x for x in bytes(gone).split(b"\0") if x])


def test_repeated_passages_odd_tables(spark):
    assert repeats.remove_repeats(_table(spark, [])).count() == 0
    found = repeats.remove_repeats(_table(spark, ["q" * 150, "q" * 150], [None, 1])).collect()
    assert {(r["doc_id"], len(r["kept"])) for r in found} == {(None, 1), (1, 0)}  # the first string has no earlier one


def test_one_of_equal_texts_stays_when_ids_repeat_or_are_missing(spark):
    text, other = (" ".join(str(i * k) for i in range(60)) for k in (7, 11))
    found = repeats.remove_repeats(_table(spark, [text, text, other, other, other], [7, 7, None, None, 9])).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in found) == [(0, 0), (0, len(other)), (7, 0), (7, len(text)), (9, 0)]


def test_splitters_follow_the_number_of_ranges():
    for texts in (10 ** 9, 10 ** 11):
        records = 90 * texts
        drawn = repeats.sample_share(texts) * records / repeats.DRAWN
        assert drawn >= 0.99 * repeats.SAMPLE_PER_RANGE * records / repeats.RANGE_RECORDS


def test_packing_keeps_every_token_once(spark, texts):
    vocabulary = packing.read_vocabulary()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = packing.pack(_table(spark, texts), vocabulary, capacity=64, open_sequences=4).collect()
    pieces, places = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == 64 * r["piece"]
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = ids
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        joined = [t for _, ids in sorted(pieces[i].items()) for t in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(_table(spark, []), vocabulary).count() == 0


def test_placement_is_best_fit_and_closes_the_fullest():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (5, 6, 7)] == [(2, 0), (3, 0), (4, 0)]  # 3 (four places left) closed for 4
    assert bins.place(4) == (2, 5)


def test_words_of_any_script_keep_their_tokens():
    tokenizer, draw = Tokenizer.from_str(packing.read_vocabulary()), random.Random(4)
    odd = [0x130, 0x1E9E, 0x212B, 0x1C5, 0xFB01, 0x1100, 0x1161, 0x4E2D, 0x958, 0x1D504, 0xAA, *range(0x300, 0x310)]
    letters = [*map(chr, [*range(33, 127), *range(161, 591), *range(880, 1024), *odd])]
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 6))) + draw.choice(["", ".", "?! ", "'s"]) for _ in range(9999)]
    for text, ids in zip(texts, packing._encoder(packing.read_vocabulary())(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_records_come_back_and_compress_better():
    chance = np.random.default_rng(3)
    docs, begins = np.sort(chance.integers(0, 1 << 20, 5000)), chance.integers(0, 4000, 5000).astype("<u4")
    for name, values in (("doc", docs), ("start", begins)):
        packed = repeats.pack(name, values)
        assert (repeats.unpack(name, pa.py_buffer(packed)) == values).all()
        size = {data: len(pa.compress(data, "lz4", asbytes=True)) for data in (packed, values.tobytes())}
        assert size[packed] < 0.8 * size[values.tobytes()]
