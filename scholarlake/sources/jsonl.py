"""Reading a snapshot's gzipped JSON Lines files.

An entity folder holds sub-folders (one per update batch) of ``.gz`` files.
By default exactly one folder level below the entity folder is read, which
is the snapshot layout; ``recursive=True`` reads ``.gz`` files at any depth.
Folder names of the form ``key=value`` do not become columns.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scholarlake.functions.lines import record_texts, typed_records
from scholarlake.model import CORRUPT_COLUMN
from scholarlake.sources.shapes import leaf_fields, struct_of


def _reader(spark: SparkSession, recursive: bool):
    if recursive:
        return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz")
    return spark.read


def jsonl_path(source_path: str, recursive: bool = False) -> str:
    """The file pattern of an entity folder."""
    source_path = source_path.rstrip("/")
    return source_path if recursive else f"{source_path}/*/*.gz"


def infer_schema(spark: SparkSession, source_path: str, *, recursive: bool = False,
                 skip: Collection[str] = ()) -> T.StructType:
    """The one nested schema covering every record of the files.

    Every record is read, since a field of a single record counts; malformed
    lines are ignored. See ``leaf_fields`` for how conflicts are settled. Name
    top-level fields whose keys are data in ``skip``: they are left out, and the
    schema that reaches Spark's driver does not grow with their keys.
    """
    lines = _reader(spark, recursive).text(jsonl_path(source_path, recursive))
    leaves = leaf_fields(record_texts(lines, "value"), skip)
    return struct_of([(r["keys"], r["type"]) for r in leaves.collect()])


def _overlay_type(inferred: T.DataType, core: T.DataType) -> T.DataType:
    if isinstance(core, T.StructType) and isinstance(inferred, T.StructType):
        return overlay_schema(inferred, core)
    if (isinstance(core, T.ArrayType) and isinstance(inferred, T.ArrayType)
            and isinstance(core.elementType, T.StructType)
            and isinstance(inferred.elementType, T.StructType)):
        return T.ArrayType(overlay_schema(inferred.elementType, core.elementType), True)
    return core


def overlay_schema(inferred: T.StructType, core: T.StructType) -> T.StructType:
    """Core fields with their declared types, then every other inferred field.

    Applied recursively through structs and arrays of structs, so extra
    nested fields survive too. Core fields missing from the data are added.
    """
    by_name = {f.name: f for f in inferred.fields}
    fields = []
    for f in core.fields:
        dtype = _overlay_type(by_name[f.name].dataType, f.dataType) if f.name in by_name else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    core_names = set(core.fieldNames())
    fields += [f for f in inferred.fields if f.name not in core_names and f.name != CORRUPT_COLUMN]
    return T.StructType(fields)


def scan_jsonl_gz(spark: SparkSession, source_path: str, schema: T.StructType, *,
                  recursive: bool = False) -> DataFrame:
    """Records of the files read with ``schema``, malformed lines kept.

    A malformed line is a row of NULLs whose text is in ``_corrupt_record``;
    a value of the wrong type is NULL and its record's text lands there too.
    Lines become records by the rules of ``record_texts``, as in line tables.
    """
    lines = _reader(spark, recursive).text(jsonl_path(source_path, recursive))
    return typed_records(record_texts(lines, "value"), schema)

