"""The one nested schema that covers differently shaped JSON records.

Every task lists which kinds of value it met at which field path, each once.
Spark groups these by path and settles the types, so a vocabulary of field
names as large as the data (words used as keys, say) stays distributed. The
module is pickled by value, so executors run it without the package installed.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct findings a task holds before it passes them on.
HELD_FINDINGS = 100_000
FINDING = pa.schema([("keys", pa.list_(pa.string())), ("depth", pa.int32()), ("kind", pa.string())])
WIDE_INTEGER = "decimal(38,0)"


def _scalar_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer" if -(1 << 63) <= value < 1 << 63 else "wide"
    return "fraction" if isinstance(value, float) else "string"


def value_kinds(record: dict, skip: Collection[str] = ()) -> Iterator[tuple[tuple[str, ...], int, str]]:
    """(keys, array depth, kind) of every value in a record but those under top-level keys in ``skip``.

    ``keys`` lead to the field; ``[]`` follows the name of an array on the way.
    """
    objects = [((), {k: v for k, v in record.items() if k not in skip})]
    while objects:
        above, fields = objects.pop()
        for name, field in fields.items():
            values = [(0, field)]
            while values:
                depth, value = values.pop()
                if isinstance(value, list):
                    yield (*above, name), depth + 1, "null"  # an array even if nothing is in it
                    values += [(depth + 1, v) for v in value]
                elif isinstance(value, dict):
                    yield (*above, name), depth, "object"
                    objects.append(((*above, name + "[]" * depth), value))
                else:
                    yield (*above, name), depth, _scalar_kind(value)


def _findings(records: DataFrame, skip: Collection[str]) -> DataFrame:
    def batch_of(seen: set) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"keys": list(k), "depth": d, "kind": kind} for k, d, kind in seen], schema=FINDING)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for text in batch["record_text"]:  # one at a time: Python never holds a whole batch again
                seen.update(value_kinds(json.loads(text.as_py(), strict=False), skip))
                if len(seen) >= HELD_FINDINGS:
                    yield batch_of(seen)
                    seen.clear()
        yield batch_of(seen)

    return records.where("shape = 'object'").select("record_text").mapInArrow(
        run, "keys array<string>, depth int, kind string")


def _scalar_type(kinds: Column) -> Column:
    def only(*names: str) -> Column:
        return F.forall(kinds, lambda k: k.isin(*names))

    return (
        F.when(F.array_size(kinds) == 0, "string").when(only("integer"), "bigint")
        .when(only("integer", "wide"), WIDE_INTEGER)
        .when(only("integer", "wide", "fraction"), "double")
        .when(only("boolean"), "boolean").otherwise("string"))


def leaf_fields(records: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """(keys, type) of every leaf field in the objects of ``record_texts``.

    Integers with fractions give double, any other mix of kinds string, only
    nulls string, an array that is always empty array<string>. A field that is
    an object in one record and something else in another is one string leaf,
    and nothing below it counts.
    """
    found = _findings(records, skip).groupBy("keys").agg(
        F.collect_set(F.struct("depth", "kind")).alias("seen"), F.max("depth").alias("deepest"),
        F.min(F.when(F.col("kind") != "null", F.col("depth"))).alias("level"))
    level = F.coalesce("level", "deepest")
    kinds = F.transform(
        F.filter("seen", lambda s: (s["depth"] == F.col("level")) & (s["kind"] != "null")),
        lambda s: s["kind"])
    fields = found.select(
        "keys", level.alias("level"), (F.col("deepest") > level).alias("mixed"), kinds.alias("kinds"),
        F.exists("seen", lambda s: s["kind"] == "object").alias("has_fields"))
    is_object = ~F.col("mixed") & (F.col("kinds") == F.array(F.lit("object")))
    leaves = fields.where(~is_object).select(
        "keys", "has_fields",
        F.concat(F.expr("repeat('array<', level)"),
                 F.when(F.col("mixed"), "string").otherwise(_scalar_type(F.col("kinds"))),
                 F.expr("repeat('>', level)")).alias("type"))
    closed = leaves.where("has_fields").select(F.col("keys").alias("closed"))
    below = (
        leaves.where(F.size("keys") > 1)
        .select("keys", F.explode(F.sequence(F.lit(1), F.size("keys") - 1)).alias("n"))
        .select("keys", F.concat(F.slice("keys", F.lit(1), F.col("n") - 1), F.array(
            F.regexp_replace(F.element_at("keys", F.col("n")), r"(\[\])+$", ""))).alias("closed"))
        .join(closed, "closed", "left_semi").select("keys")
    )
    return leaves.join(below, "keys", "left_anti").select("keys", "type")


def struct_of(fields: list[tuple[list[str], str]]) -> T.StructType:
    """The nested type with the given (keys, type) leaves, its fields in order of name."""
    types = {t: T._parse_datatype_string(t) for t in {t for _, t in fields}}
    return _nested([(keys, types[t]) for keys, t in fields])


def _nested(fields: list[tuple[list[str], T.DataType]]) -> T.StructType:
    inside: dict[str, list] = {}
    for (name, *rest), dtype in fields:
        inside.setdefault(name, []).append((rest, dtype))
    out = []
    for name, parts in sorted(inside.items()):
        if parts[0][0]:
            bare, dtype = name, _nested(parts)
            while bare.endswith("[]"):
                bare, dtype = bare[:-2], T.ArrayType(dtype)
            out.append(T.StructField(bare, dtype))
        else:
            out.append(T.StructField(name, parts[0][1]))
    return T.StructType(out)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
