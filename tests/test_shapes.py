"""The schema inferred from records of different shapes."""

import gzip
import json

from scholarlake.functions.lines import record_texts
from scholarlake.sources.jsonl import infer_schema
from scholarlake.sources.shapes import leaf_fields

# Lines made up for the test, one malformed.
LINES = [
    '{"id": "a", "n": 1, "x": 1, "flag": true, "tags": [], "who": [{"name": {"first": "A"}}]}',
    '[{"id": "b", "n": 2.5, "x": "one", "tags": [], "none": null, "grid": [[1], []]}]',
    '{"who": [{"name": {"last": 1}}, null], "mixed": {"inner": {"deep": 1}}, "grid": null, "e": {}}',
    '{"mixed": 3, "ids": [1, null, 2], "odd": [1, {"a": 2}], "N": 1, "big": 123456789012345678901}',
    '{"lost": 1} and more',
    "7",
]


def _leaves(spark, lines, **options):
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    return {".".join(r["keys"]): r["type"] for r in leaf_fields(record_texts(table), **options).collect()}


def test_leaf_types(spark):
    assert _leaves(spark, LINES) == {
        "id": "string", "n": "double", "x": "string", "flag": "boolean", "tags": "array<string>",
        "who[].name.first": "string", "who[].name.last": "bigint", "none": "string",
        "grid": "array<array<bigint>>", "mixed": "string", "ids": "array<bigint>",
        "odd": "array<string>", "N": "bigint", "big": "decimal(38,0)"}
    assert _leaves(spark, []) == {}


def test_schema_does_not_grow_with_keys_that_are_data(spark, tmp_path):
    (tmp_path / "day").mkdir()
    with gzip.open(tmp_path / "day" / "part.gz", "wt") as out:
        for i in range(100):
            words = {f"word{i}-{j}": [j] for j in range(1000)}
            out.write(json.dumps({"id": str(i), "abstract": words, "who": [{"n": i}]}) + "\n")
    schema = infer_schema(spark, str(tmp_path), skip=["abstract"])
    assert schema.simpleString() == "struct<id:string,who:array<struct<n:bigint>>>"
    assert infer_schema(spark, str(tmp_path)).fieldNames() == ["abstract", "id", "who"]
