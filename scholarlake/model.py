"""Data model of a scholarly-metadata snapshot.

A snapshot is one folder per entity, each holding sub-folders of gzipped
JSON Lines files. Converted, every entity becomes a Parquet table; `works`
is split into one folder per publication year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The typed fields of a works record. Conversion overlays these types on
# whatever the JSON reader infers, so a record missing a field still reads
# into this shape, and a value of the wrong kind becomes NULL and flags the
# record as malformed.
WORKS_CORE_DDL = (
    "id string, doi string, title string, publication_year int, publication_date string, "
    "type string, language string, cited_by_count bigint, is_retracted boolean, "
    "updated_date string, "
    "primary_location struct<source:struct<id:string,display_name:string>,is_oa:boolean,"
    "landing_page_url:string,pdf_url:string>, "
    "authorships array<struct<author:struct<id:string,display_name:string>,"
    "author_position:string,raw_affiliation_string:string,"
    "institutions:array<struct<id:string,display_name:string,country_code:string>>>>, "
    "locations array<struct<source:struct<id:string,display_name:string>,is_oa:boolean,"
    "landing_page_url:string,pdf_url:string>>, "
    "topics array<struct<id:string,display_name:string,score:double>>, "
    "concepts array<struct<id:string,display_name:string,level:bigint,score:double>>, "
    "referenced_works array<string>, "
    "grants array<struct<funder:string,funder_display_name:string,award_id:string>>, "
    "abstract_inverted_index map<string,array<bigint>>"
)


def works_core_schema() -> T.StructType:
    """The typed works fields as a ``StructType`` (needs an active session)."""
    return T._parse_datatype_string(WORKS_CORE_DDL)


# Fields every non-works entity record carries.
ENTITY_CORE_DDL = "id string, display_name string"


def entity_core_schema() -> T.StructType:
    """The typed fields of other entities as a ``StructType``."""
    return T._parse_datatype_string(ENTITY_CORE_DDL)


CORRUPT_COLUMN = "_corrupt_record"
YEAR = "publication_year"

# The 21 entity folders a snapshot conversion handles, works first.
SNAPSHOT_ENTITIES = (
    "works", "authors", "institutions", "sources", "publishers", "topics", "funders",
    "domains", "fields", "subfields", "awards", "concepts", "continents", "countries",
    "institution-types", "keywords", "languages", "licenses", "sdgs", "source-types",
    "work-types",
)

# The nine entities whose row counts check a conversion.
COUNTED_ENTITIES = (
    "works", "authors", "institutions", "sources", "publishers", "topics", "funders",
    "concepts", "keywords",
)


def table_name(entity: str) -> str:
    """Catalog name of an entity folder: hyphens become underscores."""
    return entity.replace("-", "_")


@dataclass(frozen=True)
class LinkSpec:
    """One link table: an array column of works and the element fields it keeps."""

    name: str
    array: str
    id_alias: str
    # (output column, path inside the element); an empty path is the element itself
    fields: tuple[tuple[str, str], ...]


# The six link tables flattened out of works' nested arrays.
LINK_TABLES = (
    LinkSpec("works_authorships", "authorships", "work_id", (
        ("author_id", "author.id"), ("author_name", "author.display_name"),
        ("author_position", "author_position"),
        ("raw_affiliation_string", "raw_affiliation_string"))),
    LinkSpec("works_locations", "locations", "work_id", (
        ("source_id", "source.id"), ("source_name", "source.display_name"),
        ("is_oa", "is_oa"), ("landing_page_url", "landing_page_url"),
        ("pdf_url", "pdf_url"))),
    LinkSpec("works_topics", "topics", "work_id", (
        ("topic_id", "id"), ("topic_name", "display_name"), ("topic_score", "score"))),
    LinkSpec("works_concepts", "concepts", "work_id", (
        ("concept_id", "id"), ("concept_name", "display_name"),
        ("concept_level", "level"), ("concept_score", "score"))),
    LinkSpec("works_citations", "referenced_works", "citing_work_id", (
        ("cited_work_id", ""),)),
    LinkSpec("works_grants", "grants", "work_id", (
        ("funder_id", "funder"), ("funder_name", "funder_display_name"),
        ("award_id", "award_id"))),
)

LINKS_BY_NAME = {spec.name: spec for spec in LINK_TABLES}
