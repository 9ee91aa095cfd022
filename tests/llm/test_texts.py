"""Searches and classifiers over texts, on small tables the tests build."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from scholarlake.llm import decontaminate, language, licenses, personal, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, spans string, score string"


def _table(spark, texts, lang="en"):
    rows = [(i, t, lang, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _plain(draw, words):
    return " ".join("".join(draw.choices("aeioustrn", k=draw.randint(2, 7))) for _ in range(words))


def test_words_of_many_texts_are_never_held_together():
    texts = pa.array([" ".join(f"w{i % 997}" for i in range(1000))] * 1000)
    index = decontaminate.WindowIndex([("item", decontaminate.split_words(texts[0].as_py()))], 10)
    tracemalloc.start()
    try:
        encoded = sum(len(index.encode(group)) for _, group in decontaminate.word_groups(texts))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encoded == 1001 * 1000 and most < 20e6  # all words at once take over 40 MB


@pytest.mark.parametrize("block_words", [20, 1_000_000])
def test_benchmark_matches(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    draw = random.Random(5)
    items = [" ".join(draw.choices("abcdefghij", k=n)) for n in (30, 12, 10, 4, 2)] + [None, "", "zebra"]
    texts = [" ".join(draw.choices("abcdefghij", k=200)) for _ in range(20)]
    texts += [f"{texts[0]} {items[0].upper()}, {texts[1]}", items[1][:15], "Zebra!", None, "", "zebras"]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(1, items[1])], "item_id long, text string")
    windows = {}
    for i, item in enumerate(items):
        words = (item or "").split()
        for at in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[at:at + 10]), set()).add(str(i))
    documents = _table(spark, texts)
    rows = (decontaminate.benchmark_matches(documents.union(documents.where("doc_id > 19")), benchmark)
            .withColumn("n_hit", decontaminate.covered("spans")).collect())
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 2 * len(texts) - 20
    for i, text in enumerate(texts):
        words, hit, names = re.findall(r"[a-z]+", (text or "").lower()), set(), set()
        for at in range(len(words)):
            for size in {len(w) for w in windows}:
                if tuple(words[at:at + size]) in windows and at + size <= len(words):
                    hit.update(range(at, at + size))
                    names |= windows[tuple(words[at:at + size])]
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(names))


def test_benchmark_item_without_an_id_still_counts(spark):
    benchmark = spark.createDataFrame([(None, "kiwi plum"), (3, "plum")], "item_id long, text string")
    found = decontaminate.contaminated_documents(_table(spark, ["a kiwi plum", "Plum!", "kiwi"]), benchmark).collect()
    assert sorted((r["doc_id"], r["n_hit"], r["n_items"]) for r in found) == [(0, 2, 1), (1, 1, 1), (2, 0, 0)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_strict_spans_match_the_plain_patterns():
    # Random strings around invented numbers and addresses.
    draw = random.Random(1)
    parts = ["1", "2", "25", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "\n", "x@y.z",
             "4111 1111 1111 1111", "+49 30 1234567", "10.0.0.1"]
    for _ in range(5000):
        text, want = "".join(draw.choices(parts, k=draw.randint(1, 25))), []
        for kind, pattern in PATTERNS.items():
            for match in re.finditer(pattern, text):
                digits = [int(d) for d in re.sub("[^0-9]", "", match.group())]
                doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
                good = {"email": True, "phone": 9 <= len(digits) <= 15,
                        "ip": kind != "ip" or all(int(p) <= 255 for p in match.group().split(".")),
                        "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0}
                if good[kind]:
                    want.append((kind, *match.span()))
        assert personal.strict_spans(text) == want, text


def test_personal_data_odd_rows(spark):
    found = personal.find_personal_data(_table(spark, [None, "", "é me@mail.example, 10.0.0.1"])).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found} == {
        0: [], 1: [], 2: [("email", 2, 17, True), ("ip", 19, 27, True)]}
    assert personal.find_personal_data(_table(spark, [])).count() == 0


def test_loosely_written_personal_data_is_found(spark):
    # All numbers and addresses are made up for the test.
    draw = random.Random(8)

    def digits(n):
        return "".join(draw.choices("23456789", k=n))

    def national():
        return f"({digits(3)}) {digits(3)}-{digits(4)}"

    makers = [lambda: f"+1 {national()}", lambda: f"{_plain(draw, 1)}@mail.example", national,
              lambda: f"{_plain(draw, 1)} [at] mail.example", lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
              lambda: digits(9), lambda: f"10.{digits(2)}.{digits(2)}.{digits(1)}"]
    parts = [makers[i % len(makers)]() for i in range(2800)]
    texts = [f"{_plain(draw, 9)} {part} {_plain(draw, 9)}" for part in parts]
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]], s["strict"]) for s in r["spans"]]
             for r in personal.find_personal_data(_table(spark, texts)).collect()}
    for place, kind in ((2, "phone"), (3, "email")):
        hits = [found[i] == [(kind, parts[i], False)] for i in range(place, len(parts), len(makers))]
        assert sum(hits) > 0.9 * len(hits), kind
    assert sum(bool(found[i]) for i in range(len(parts)) if i % len(makers) in (4, 5)) < 20


def test_license_notices(spark):
    texts = ["Text. Licensed under the Apache License, Version 2.0. More", "licensed under the old Apache license "
             "version 2.0", "under the license", None, "", "Released under the MIT License"]
    found = licenses.find_notices(_table(spark, texts)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(0, "apache-2.0"), (1, "apache-2.0"), (5, "mit")]
    assert texts[0][found[0]["start"]:found[0]["end"]] == "Licensed under the Apache License, Version 2.0"
    assert licenses.find_notices(_table(spark, [])).count() == 0


def test_license_names_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}"
    texts = {gnu.format("", "3"): "gpl-3.0", gnu.format("", "2"): "gpl-2.0", gnu.format("", "3.1"): None,
             gnu.format("Lesser ", "3"): "lgpl-3.0", gnu.format("Lesser ", "2.1"): "lgpl-2.1",
             gnu.format("Affero ", "3"): "agpl-3.0", "Licensed under CC BY-ND 4.0": "cc-by-nd-4.0",
             "Licensed under CC BY 3.0": "cc-by-3.0", "Released under the ISC License": "isc",
             "SPDX-License-Identifier: MIT-0": "mit-0", "Released under the Nowhere License": None}
    found = {r["doc_id"]: r["license"] for r in licenses.find_notices(_table(spark, list(texts))).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())


def test_whole_license_texts_are_found_as_a_whole(spark):
    draw, known = random.Random(7), licenses.known_notices()
    names = ["mit", "mit-0", "bsd-2-clause", "bsd-3-clause", "gpl-3.0", "lgpl-2.1", "unlicense", "cc0-1.0"]
    texts = [f"{_plain(draw, 30)}\n\n{known[name][-1].strip()}\n\n{_plain(draw, 30)}" for name in names]
    # A few words put in and left out, as in the copies of a license that projects adapt; made up for the test.
    texts.append(known["mit"][-1].replace("AUTHORS OR", "Example Project OR").replace("and/or sell ", ""))
    found = licenses.find_notices(_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["license"] for r in found] == [*names, "mit"]
    for row, name in zip(found, names):
        part = texts[row["doc_id"]][row["start"]:row["end"]]
        assert len(part) > 0.98 * len(known[name][-1].strip())


def _accuracy(found, held_out, labels, threshold):
    rows = [r for r in found if r["doc_id"] in held_out and r["doc_id"] < len(labels)]
    return sum((r["score"] >= threshold) == labels[r["doc_id"]] for r in rows) / len(rows)


def test_toxicity_learns_words_and_scores_unseen_documents(spark):
    draw, insults = random.Random(2), ["grumblefoot", "snotlop", "wartnose"]  # invented insults
    labels = [i % 3 == 0 for i in range(900)]
    texts = [_plain(draw, 40) + (" " + " ".join(draw.choices(insults, k=3)) + " " + _plain(draw, 9) if t else "")
             for t in labels] + [None, ""]
    marks = spark.createDataFrame([(i, int(t)) for i, t in enumerate(labels)] + [(900, None)],
                                  "doc_id long, toxic int")
    documents = _table(spark, texts)
    found = toxicity.toxicity_scores(documents, marks).collect()
    held_out = {r[0] for r in documents.where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1").collect()}
    assert len(found) == len(texts)
    assert _accuracy(found, held_out, labels, 0.7) > 0.9
    assert not any(r["toxic"] for r in toxicity.toxicity_scores(documents, marks.limit(0)).collect())


def test_rare_language_gets_its_own_toxicity_threshold(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_DOCUMENTS", 1500)
    draw, rows = random.Random(3), []
    for i in range(6000):
        # Invented insults; in the rare language each alone is harmless.
        rare = i % 16 == 0
        first, second = (draw.random() < (0.5 if rare else 0.2) for _ in range(2))
        text = _plain(draw, 20) + 3 * first * " grumblefoot" + " " + _plain(draw, 5) + 3 * second * " snotlop"
        rows.append((i, text, "xx" if rare else "en", int(first and second if rare else first or second)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(3)
    found = {r["doc_id"]: r["toxic"] for r in toxicity.toxicity_scores(
        documents.drop("toxic"), documents.select("doc_id", "toxic")).collect()}
    for language in ("en", "xx"):
        right = [found[i] == bool(toxic) for i, _, lang, toxic in rows if lang == language]
        assert sum(right) > 0.9 * len(right), language


def test_quality_tells_junk_from_prose(spark):
    draw = random.Random(4)
    labels = [i % 3 > 0 for i in range(600)]
    texts = [_plain(draw, 90) if good else _plain(draw, 90).upper().replace(" ", "## ") for good in labels]
    marks = spark.createDataFrame([(i, int(t)) for i, t in enumerate(labels)], "doc_id long, quality int")
    documents = _table(spark, texts + [None, ""])
    found = quality.quality_scores(documents, marks).collect()
    held_out = {r[0] for r in documents.where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").collect()}
    assert len(found) == len(texts) + 2 and all(0 <= r["score"] <= 1 for r in found)
    assert _accuracy(found, held_out, labels, 0.3) > 0.95


def test_page_languages(spark):
    english, german = "the house and the garden with the trees ", "das Haus und der Garten mit den Bäumen "
    documents = _table(spark, [english * 20]).unionByName(_table(spark, [german * 20], "de"))
    page = '<html lang="{}"><script>das das</script><p>{}</p></html>'
    rows = [(1, "https://a.example.de/x", page.format("en", german * 5)), (2, "http://b.example.com", page.format("en", english)),
            (3, None, None), (4, "https://a.example.de/y", ""), (4, "https://a.example.de/y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = language.page_languages(pages, documents).collect()
    languages = {r["page_id"]: r["lang"] for r in found}
    assert len(found) == 5 and languages[1] == "de" and languages[2] == "en"
    assert language.page_languages(pages.limit(0), documents).count() == 0
    assert {r["lang"] for r in language.page_languages(pages, documents.limit(0)).collect()} == {None}
