"""Explicit schemas for all input and stored tables. Schema inference is never used."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

_VARCHAR = re.compile(r"varchar\((\d+)\)")


def ddl(types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key, column types and default values.

    A ``varchar(n)`` column is stored as a plain string and its length is checked as a constraint,
    because Spark would otherwise fail the entire write on a single oversized value.
    """

    name: str
    key: tuple[str, ...]
    declared: Mapping[str, str]
    defaults: Mapping[str, int | bool] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.declared)

    @property
    def types(self) -> dict[str, str]:
        return {
            name: _VARCHAR.sub("string", dtype) for name, dtype in self.declared.items()
        }

    @property
    def ddl(self) -> str:
        return ddl(self.types)

    @property
    def length_limits(self) -> dict[str, int]:
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.declared.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}


KEYWORD = "struct<display_name: string, score: double>"
_FIELD_SUBFIELD_DDL = (
    "field: struct<display_name: string>, subfield: struct<display_name: string>"
)

# Schema of a raw work record from the source.
WORK = {
    "id": "string",
    "doi": "string",
    "title": "string",
    "display_name": "string",
    "publication_year": "int",
    "publication_date": "string",
    "type": "string",
    "language": "string",
    "cited_by_count": "int",
    "referenced_works_count": "int",
    "is_retracted": "boolean",
    "is_paratext": "boolean",
    "created_date": "string",
    "updated_date": "string",
    "abstract_inverted_index": "map<string, array<int>>",
    "open_access": "struct<is_oa: boolean, oa_status: string, oa_url: string>",
    "primary_location": """struct<
        pdf_url: string, landing_page_url: string, license: string,
        source: struct<
            display_name: string, host_organization_name: string, issn_l: string,
            is_core: boolean>>""",
    "keywords": f"array<{KEYWORD}>",
    "concepts": "array<struct<id: string, display_name: string, score: double>>",
    "primary_topic": f"struct<{_FIELD_SUBFIELD_DDL}>",
    "topics": f"array<struct<display_name: string, score: double, {_FIELD_SUBFIELD_DDL}>>",
    "authorships": """array<struct<
        author_position: string, is_corresponding: boolean,
        author: struct<id: string, display_name: string, orcid: string>,
        institutions: array<struct<id: string, display_name: string>>,
        countries: array<string>, raw_affiliation_strings: array<string>>>""",
}

RAW_WORKS = Table(
    "raw_works", ("ord",), {"ord": "bigint", "fetched_at": "timestamp_ntz", **WORK}
)

WORK_FILES = Table(
    "work_files",
    ("file_name",),
    {"file_name": "string", "landed_at": "timestamp_ntz", "content": "string"},
)

CONCEPTS = Table(
    "concepts",
    ("id",),
    {"id": "string", "display_name": "string", "cited_by_count": "bigint"},
)

CITATION_UPDATES = Table(
    "citation_updates",
    ("update_id",),
    {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        "paper_id": "string",
        "title": "string",
        "cited_by_count": "int",
        "updated_date": "timestamp_ntz",
    },
)

REMOVALS = Table(
    "removals",
    ("request_id",),
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "entity": "string",
        "entity_id": "string",
    },
)

SEARCH_REQUESTS = Table(
    "search_requests",
    ("search_id",),
    {"search_id": "bigint", "kind": "string", "search_text": "string"},
)

PAPERS = Table(
    "papers",
    ("paper_id",),
    {
        "paper_id": "varchar(255)",
        "doi": "varchar(255)",
        "title": "string",
        "publication_year": "int",
        "publication_date": "date",
        "paper_type": "varchar(50)",
        "language": "varchar(10)",
        "journal_name": "varchar(500)",
        "publisher": "varchar(500)",
        "journal_issn": "varchar(20)",
        "is_core_journal": "boolean",
        "is_open_access": "boolean",
        "oa_status": "varchar(50)",
        "pdf_url": "string",
        "landing_page_url": "string",
        "license": "varchar(100)",
        "author_count": "int",
        "first_author_name": "varchar(255)",
        "corresponding_author_name": "varchar(255)",
        "institution_count": "int",
        "country_count": "int",
        "first_institution": "varchar(500)",
        "first_country": "varchar(5)",
        "cited_by_count": "int",
        "referenced_works_count": "int",
        "fwci": "decimal(10,4)",
        "citation_percentile": "decimal(5,2)",
        "primary_topic": "varchar(500)",
        "top_concept_1": "varchar(255)",
        "top_concept_2": "varchar(255)",
        "top_concept_3": "varchar(255)",
        "keywords": "array<string>",
        "is_retracted": "boolean",
        "is_paratext": "boolean",
        "has_abstract": "boolean",
        "ai_relevance_score": "decimal(5,4)",
        "has_ai_field": "boolean",
        "created_date": "timestamp_ntz",
        "updated_date": "timestamp_ntz",
        "ingested_at": "timestamp_ntz",
    },
    defaults={
        "cited_by_count": 0,
        "referenced_works_count": 0,
        "is_retracted": False,
        "is_paratext": False,
        "has_abstract": False,
    },
)

AUTHORS = Table(
    "authors",
    ("author_id",),
    {
        "author_id": "varchar(255)",
        "display_name": "varchar(500)",
        "orcid": "varchar(255)",
        "total_papers": "bigint",
        "total_citations": "bigint",
        "h_index": "int",
        "primary_institution": "varchar(500)",
        "primary_country": "varchar(5)",
        "first_seen_date": "date",
        "last_seen_date": "date",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    defaults={"total_papers": 0, "total_citations": 0},
)

# Author columns derived from the papers and paper_authors tables.
AUTHOR_METRICS = (
    "total_papers",
    "total_citations",
    "h_index",
    "first_seen_date",
    "last_seen_date",
)

AUTHOR_PROFILES = Table(
    AUTHORS.name,
    AUTHORS.key,
    {
        name: dtype
        for name, dtype in AUTHORS.declared.items()
        if name not in AUTHOR_METRICS
    },
)

PAPER_AUTHORS = Table(
    "paper_authors",
    ("paper_id", "author_id"),
    {
        "paper_id": "varchar(255)",
        "author_id": "varchar(255)",
        "author_position": "varchar(20)",
        "author_sequence": "int",
        "is_corresponding": "boolean",
        "institution_names": "array<string>",
        "institution_ids": "array<string>",
        "countries": "array<string>",
        "raw_affiliation_strings": "array<string>",
        "created_at": "timestamp_ntz",
    },
    defaults={"is_corresponding": False},
)

STORED_TABLES = (PAPERS, AUTHORS, PAPER_AUTHORS)

# Secondary index on paper_authors, partitioned by author for fast lookup of an author's papers.
AUTHOR_PAPERS = Table(
    "author_papers",
    ("author_id", "paper_id"),
    {"author_id": "string", "paper_id": "string"},
)
