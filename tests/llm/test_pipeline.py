"""The corpus stages on small tables of invented texts, with repeated and missing ids."""

import random

import pytest

import corpus_pipeline
from scholarlake.llm.simhash import fingerprint

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, text_hash string, "
          "_id string, _text long, row string")
# An invented benchmark item.
ITEM = "which of these seven rivers carries most water to the northern sea in early spring"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 1, "x", "y", "a", 7, "b") for i, t in rows], SCHEMA).repartition(3)


def _texts(docs):
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def _prose(draw, n=40):
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture()
def folder(spark, tmp_path):
    """Labelled texts in which one invented word marks the toxic ones, and a benchmark."""
    draw = random.Random(5)
    rows = [(i, _prose(draw) + (" grumblefoo" if i % 3 == 0 else "")) for i in range(600)]
    _documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i, _ in rows],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", ITEM), (None, "x"), ("b2", None)], "item_id string, text string"
                          ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_exact_copies_leave_one_row(spark):
    docs = _documents(spark, [(1, "a"), (9, "a"), (9, "a"), (1, "b"), (None, "a"), (None, "c"),
                              (None, "c"), (4, None), (4, "")])
    found = _texts(corpus_pipeline.drop_copies(spark, docs, ""))
    assert [(i, t or "") for i, t in found] == [(1, "b"), (4, ""), (9, "a"), (None, "c")]


def test_near_copies_leave_one_row(spark):
    draw = random.Random(6)
    one, two, three, four = (_prose(draw, 200) for _ in range(4))
    docs = _documents(spark, [(3, one), (3, one), (5, one.upper()), (5, two), (None, two), (7, four),
                              (7, four.upper()), (None, three), (None, three), (None, _prose(draw, 200))])
    found = _texts(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert [i for i, _ in found] == [3, 5, 7, None, None]
    assert (5, two) in found and (None, three) in found


def test_near_copies_are_told_by_text_when_ids_repeat_or_miss(spark):
    draw = random.Random(9)
    one, two, three = (_prose(draw, 400) for _ in range(3))
    near = next(t for i in range(400) for t in [" ".join(three.split()[:i] + ["zz"] + three.split()[i + 1:])]
                if 0 < (fingerprint(t) ^ fingerprint(three)).bit_count() <= 2)
    found = _texts(corpus_pipeline.drop_near_copies(
        spark, _documents(spark, [(3, one), (3, two), (None, three), (None, near)]), ""))
    assert [t for i, t in found if i == 3] == sorted([one, two])
    assert len(found) == 3


def test_benchmark_text_goes_and_its_namesakes_stay(spark, folder):
    docs = _documents(spark, [(1, f"so {ITEM} yes"), (1, "clean"), (None, ITEM), (None, "fine"), (2, None)])
    found = _texts(corpus_pipeline.drop_benchmark_text(spark, docs, folder))
    assert found == [(1, "clean"), (2, None), (None, "fine")]


def test_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stay = _texts(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert sum("grumblefoo" in t for _, t in stay) <= 6 and len(stay) >= 394
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == {i for i, _ in stay}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, folder, name, stage):
    assert stage(spark, _documents(spark, []), folder).count() == 0
