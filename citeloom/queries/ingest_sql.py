"""DuckDB SQL equivalents of the ingest queries.

The statements share chains of common table expressions (CTEs). The import chain starts from
``records``: works with a ``batch``, its ``fetched_at`` and a globally unique ``ord``.
"""

from citeloom.queries.common_sql import (
    extract_id,
    exact_percentage,
    count_if,
    place,
    strip_whitespace,
    too_long,
    total,
)
from citeloom.queries.quality_sql import build_check_ctes
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS


def try_parse_timestamp(text: str) -> str:
    """Build SQL that parses a date string as a timestamp, yielding null if it is invalid."""
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    tz_pattern = r"(Z|[+-]\d\d:\d\d)"
    matches_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern}{tz_pattern}?)?')"
    )
    parsed = f"try_cast(regexp_replace({text}, '{tz_pattern}$', '') AS TIMESTAMP)"
    return f"if({matches_format} AND {text} NOT LIKE '0000%', {parsed}, NULL)"


def _remove_prefix(text: str, prefix: str) -> str:
    return (
        f"if(starts_with({text}, '{prefix}'), replace({text}, '{prefix}', ''), {text})"
    )


def _topic_match_score(topic: str, ai_score: float, cs_score: float) -> str:
    return f"""CASE
        WHEN lower({topic}.field.display_name) LIKE '%artificial intelligence%'
          OR lower({topic}.subfield.display_name) LIKE '%artificial intelligence%'
            THEN {ai_score}::DOUBLE
        WHEN lower({topic}.field.display_name) LIKE '%computer science%' THEN {cs_score}::DOUBLE
    END"""


def _latest_values(columns: str, known_only: bool = False) -> str:
    """Build aggregates for each column's latest value, ignoring nulls if ``known_only``."""
    return ", ".join(
        f"last({column} ORDER BY fetched_at NULLS FIRST, ord)"
        f"{f' FILTER ({column} IS NOT NULL)' if known_only else ''} AS {column}"
        for column in columns.split()
    )


_SCORE = "if(isnan(e.score), 0, coalesce(e.score, 0))"
_METHODS = "machine learning|deep learning|neural network"

SCORED = f"""
    scored AS (
        SELECT *,
            least(1, greatest(0,
                list_max([{_SCORE} * CASE
                    WHEN regexp_matches(lower(e.display_name), 'artificial intelligence|^ai$')
                        THEN 2
                    WHEN regexp_matches(lower(e.display_name),
                        '{_METHODS}|computer vision|natural language|reinforcement learning')
                        THEN 1.5 END FOR e IN keywords]),
                list_max([{_SCORE} * CASE
                    WHEN lower(e.display_name) LIKE '%artificial intelligence%' THEN 2
                    WHEN regexp_matches(lower(e.display_name), '{_METHODS}') THEN 1.5
                    END FOR e IN concepts]),
                list_max([{_SCORE} * {_topic_match_score("e", 0.8, 0.4)} FOR e IN topics]),
                {_topic_match_score("primary_topic", 0.9, 0.5)}
            )) AS relevance_score,
            len([e FOR e IN list_concat(
                    [primary_topic.field, primary_topic.subfield],
                    [t.field FOR t IN topics], [t.subfield FOR t IN topics])
                 IF regexp_matches(lower(e.display_name), 'artificial intelligence|ai')]) > 0
                AS has_ai_topic,
            relevance_score >= 0.7::DOUBLE OR has_ai_topic AS kept
        FROM raw_works
    )"""

_FETCHED = f"""{SCORED},
    retrieved AS (
        SELECT * FROM scored
        WHERE fetched_at::DATE - {try_parse_timestamp("publication_date")}::DATE BETWEEN 0 AND 3
          AND list_contains([c.id FOR c IN concepts], (
              SELECT id FROM concepts WHERE lower(display_name) LIKE '%artificial intelligence%'
              ORDER BY coalesce(cited_by_count, 0) DESC, id LIMIT 1))
    ),
    fetched AS (
        SELECT *, row_number() OVER (PARTITION BY fetched_at ORDER BY relevance_score DESC, ord)
                      AS run_rank
        FROM retrieved WHERE kept
    )"""

_RAW_RECORDS = "records AS (SELECT *, fetched_at AS batch FROM raw_works)"

_FETCHED_RECORDS = f"""{_FETCHED},
    records AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY fetched_at, run_rank) AS ord),
               fetched_at AS batch
        FROM fetched
    )"""

_DISPLAY_NAME_SCHEMA = '{"display_name": "VARCHAR"}'
_WORK_JSON_SCHEMA = f"""{{
    "id": "VARCHAR", "doi": "VARCHAR", "title": "VARCHAR", "display_name": "VARCHAR",
    "publication_year": "INT", "publication_date": "VARCHAR", "type": "VARCHAR",
    "language": "VARCHAR", "cited_by_count": "INT", "referenced_works_count": "INT",
    "is_retracted": "BOOL", "is_paratext": "BOOL", "created_date": "VARCHAR",
    "updated_date": "VARCHAR", "abstract_inverted_index": "MAP(VARCHAR, INT[])",
    "open_access": {{"is_oa": "BOOL", "oa_status": "VARCHAR", "oa_url": "VARCHAR"}},
    "primary_location": {{
        "pdf_url": "VARCHAR", "landing_page_url": "VARCHAR", "license": "VARCHAR",
        "source": {{"display_name": "VARCHAR", "host_organization_name": "VARCHAR",
                    "issn_l": "VARCHAR", "is_core": "BOOL"}}}},
    "concepts": [{{"id": "VARCHAR", "display_name": "VARCHAR", "score": "DOUBLE"}}],
    "topics": [{_DISPLAY_NAME_SCHEMA}],
    "authorships": [{{
        "author_position": "VARCHAR", "is_corresponding": "BOOL",
        "author": {{"id": "VARCHAR", "display_name": "VARCHAR", "orcid": "VARCHAR"}},
        "institutions": [{{"id": "VARCHAR", "display_name": "VARCHAR"}}],
        "countries": ["VARCHAR"], "raw_affiliation_strings": ["VARCHAR"]}}]
}}"""

_FILES = """
    files AS (
        SELECT *, CASE WHEN NOT json_valid(content) THEN 'invalid_json'
                       WHEN json_type(content) = 'ARRAY' THEN 'ok' ELSE 'not_array' END AS status,
               if(status = 'ok', content, NULL)::JSON::JSON[] AS elements
        FROM work_files
    )"""

FILE_RECORDS = f"""{_FILES},
    records AS (
        SELECT file_name AS batch, landed_at AS fetched_at, record_no,
               row_number() OVER (ORDER BY landed_at, file_name, record_no) AS ord,
               unnest(json_transform(element, '{_WORK_JSON_SCHEMA}')),
               [{{'display_name': if(json_type(k) = 'VARCHAR', k ->> '$', k ->> 'display_name')}}
                FOR k IN (element -> 'keywords')::JSON[]] AS keywords
        FROM (SELECT file_name, landed_at, unnest(elements) AS element,
                     generate_subscripts(elements, 1) AS record_no FROM files)
    )"""

_CLEANED = f"""
    flat AS (
        SELECT ord, {extract_id("id")} AS paper_id,
               nullif({_remove_prefix("doi", "https://doi.example/")}, '') AS doi,
               coalesce(nullif(title, ''), display_name) AS title,
               coalesce(year(published), publication_year)::INT AS publication_year,
               published AS publication_date, type AS paper_type, language,
               primary_location.source.display_name AS journal_name,
               primary_location.source.host_organization_name AS publisher,
               primary_location.source.issn_l AS journal_issn,
               primary_location.source.is_core AS is_core_journal,
               open_access.is_oa AS is_open_access, open_access.oa_status AS oa_status,
               coalesce(nullif(primary_location.pdf_url, ''), open_access.oa_url) AS pdf_url,
               primary_location.landing_page_url AS landing_page_url,
               primary_location.license AS license,
               least(coalesce(r.cited_by_count, 0), 100000) AS cited_by_count,
               least(coalesce(r.referenced_works_count, 0), 10000) AS referenced_works_count,
               is_retracted IS TRUE AS is_retracted, is_paratext IS TRUE AS is_paratext,
               coalesce(cardinality(abstract_inverted_index) > 0, false) AS has_abstract,
               {try_parse_timestamp("created_date")} AS created_date,
               {try_parse_timestamp("updated_date")} AS updated_date,
               coalesce(nullif(r.publication_year, 0) <> year(published), false) AS year_fixed,
               if(r.cited_by_count > 100000, 1, 0) + if(r.referenced_works_count > 10000, 1, 0)
                   AS values_capped
        FROM (SELECT *, {try_parse_timestamp("publication_date")}::DATE AS published FROM records) r
    ),
    ranked_concepts AS (
        SELECT ord, list(e.display_name ORDER BY {_SCORE} DESC, place) AS names
        FROM (SELECT ord, unnest(concepts) AS e, generate_subscripts(concepts, 1) AS place
              FROM records)
        GROUP BY ord
    ),
    subjects AS (
        SELECT ord, topics[1].display_name AS primary_topic,
               names[1] AS top_concept_1, names[2] AS top_concept_2, names[3] AS top_concept_3,
               if(len(r.keywords) > 0, [k.display_name FOR k IN r.keywords], NULL) AS keywords,
               len([t FOR t IN list_concat([title], names, [k.display_name FOR k IN r.keywords])
                    IF regexp_matches(lower(t), 'artificial intelligence|{_METHODS}|ai|ml|dl')]
               ) > 0 AS has_ai_field,
               if(has_ai_field, 0.5, 0)::DECIMAL(5, 4) AS ai_relevance_score
        FROM records r LEFT JOIN ranked_concepts USING (ord)
    ),
    entries AS (
        SELECT ord, place, a, {extract_id("a.author.id")} AS author_id,
               count(author_id) OVER (PARTITION BY ord ORDER BY place)::INT AS author_sequence,
               bool_or(author_id IS NULL) OVER (PARTITION BY ord) AS lost_authors,
               author_id IS NOT NULL AND a.author_position IS NOT DISTINCT FROM 'first' AS is_first,
               bool_or(is_first) OVER (PARTITION BY ord) AS has_first,
               [i.display_name FOR i IN a.institutions IF i.display_name <> ''] AS institutions,
               [regexp_extract(i.id, '[^/]*$') FOR i IN a.institutions IF i.id <> ''] AS ids,
               [c FOR c IN a.countries IF c <> ''] AS named_countries
        FROM (SELECT ord, unnest(authorships) AS a, generate_subscripts(authorships, 1) AS place
              FROM records)
    ),
    summaries AS (
        SELECT ord, count(author_id)::INT AS author_count,
               first(a.author.display_name ORDER BY is_first DESC, place)
                   FILTER (is_first OR lost_authors AND author_id IS NOT NULL) AS first_author_name,
               first(a.author.display_name ORDER BY place) FILTER (a.is_corresponding)
                   AS corresponding_author_name,
               list_unique(flatten(list(institutions)))::INT AS institution_count,
               list_unique(flatten(list(named_countries)))::INT AS country_count,
               flatten(list(institutions ORDER BY place))[1] AS first_institution,
               flatten(list(named_countries ORDER BY place))[1] AS first_country
        FROM records LEFT JOIN entries USING (ord) GROUP BY ord
    ),
    record_authors AS (
        SELECT ord, author_id, coalesce(a.author.display_name, 'Unknown Author') AS display_name,
               nullif(string_split(a.author.orcid, 'orcid.example/')[-1], '') AS orcid,
               a.institutions[1].display_name AS primary_institution,
               a.countries[1] AS primary_country
        FROM entries WHERE author_id IS NOT NULL
        QUALIFY place = max(place) OVER (PARTITION BY ord, author_id)
    ),
    record_links AS (
        SELECT ord, author_id, paper_id,
               if(lost_authors AND NOT has_first AND author_sequence = 1
                  AND a.author.display_name <> '', 'first', a.author_position) AS author_position,
               author_sequence, a.is_corresponding IS TRUE AS is_corresponding,
               if(len(institutions) > 0, institutions, NULL) AS institution_names,
               if(len(ids) > 0, ids, NULL) AS institution_ids,
               if(len(a.countries) > 0, a.countries, NULL) AS countries,
               if(len(a.raw_affiliation_strings) > 0, a.raw_affiliation_strings, NULL)
                   AS raw_affiliation_strings
        FROM entries JOIN flat USING (ord) WHERE author_id IS NOT NULL
        QUALIFY place = min(place) OVER (PARTITION BY ord, author_id)
    ),
    doi_holders AS (
        SELECT ord, min(ord) OVER (PARTITION BY batch, {_remove_prefix("doi_key", "doi:")}) AS holder
        FROM (SELECT ord, batch, {strip_whitespace("lower(flat.doi)")} AS lowered,
                     {_remove_prefix("lowered", "https://doi.example/")} AS doi_key
              FROM flat JOIN records USING (ord)
              WHERE paper_id IS NOT NULL AND flat.doi IS NOT NULL)
    ),
    record_papers AS (FROM flat JOIN subjects USING (ord) JOIN summaries USING (ord)),
    violations AS (
        SELECT ord, 'valid_year' AS rule FROM flat WHERE publication_year NOT BETWEEN 1900 AND 2100
        UNION SELECT ord, 'valid_citation_count' FROM flat WHERE cited_by_count < 0
        UNION SELECT ord, 'valid_reference_count' FROM flat WHERE referenced_works_count < 0
        UNION SELECT ord, 'too_long' FROM record_papers WHERE {too_long(PAPERS)}
        UNION SELECT ord, 'valid_authors' FROM record_authors WHERE {too_long(AUTHORS)}
        UNION SELECT ord, 'valid_links' FROM record_links WHERE {too_long(PAPER_AUTHORS)}
        UNION SELECT ord, 'readable_date' FROM (
            SELECT ord, unnest([publication_date, created_date, updated_date]) AS day FROM records
        ) WHERE day IS NOT NULL AND {try_parse_timestamp("day")} IS NULL
    ),
    routed AS (
        SELECT ord, fetched_at, paper_id, nullif(holder, ord) AS duplicate_of,
               CASE WHEN paper_id IS NULL THEN 'missing_id'
                    WHEN holder < ord THEN 'duplicate_doi'
                    WHEN p.title IS NULL THEN 'missing_title'
                    WHEN author_count = 0 THEN 'no_valid_authors'
                    WHEN ord IN (SELECT ord FROM violations) THEN 'constraint_violation'
                    ELSE 'accepted' END AS outcome
        FROM record_papers p JOIN records USING (ord) LEFT JOIN doi_holders USING (ord)
    ),
    accepted AS (SELECT ord, fetched_at FROM routed WHERE outcome = 'accepted')"""

_OVERWRITTEN_COLUMNS = """title author_count institution_count country_count cited_by_count
    referenced_works_count is_retracted is_paratext has_abstract updated_date ingested_at"""
_PAPER_VALUES = ", ".join(
    _latest_values(column, known_only=column not in _OVERWRITTEN_COLUMNS.split())
    for column in PAPERS.columns[1:]
)
_ACTION = """CASE WHEN count(ord) = 0 THEN 'unchanged' WHEN count(ord) < count(*) THEN 'updated'
    ELSE 'inserted' END AS action"""

MERGED = f"""{_CLEANED},
    merged_papers AS (
        SELECT paper_id, {_PAPER_VALUES}, {_ACTION}
        FROM (FROM papers UNION ALL BY NAME
              SELECT *, fetched_at AS ingested_at FROM record_papers JOIN accepted USING (ord))
        GROUP BY paper_id
    ),
    merged_authors AS (
        SELECT author_id,
               {_latest_values("display_name orcid primary_institution primary_country", True)},
               first(created_at ORDER BY fetched_at NULLS FIRST) AS created_at,
               {_latest_values("updated_at")}, {_ACTION}
        FROM (FROM authors UNION ALL BY NAME
              SELECT *, fetched_at AS created_at, fetched_at AS updated_at
              FROM record_authors JOIN accepted USING (ord))
        GROUP BY author_id
    ),
    merged_links AS (
        SELECT paper_id, author_id, {_latest_values("author_position author_sequence is_corresponding")},
               {_latest_values("institution_names institution_ids countries", True)},
               {_latest_values("raw_affiliation_strings", True)}, {_latest_values("created_at")}, {_ACTION}
        FROM (FROM paper_authors UNION ALL BY NAME
              SELECT *, fetched_at AS created_at FROM record_links JOIN accepted USING (ord))
        GROUP BY paper_id, author_id
    )"""

_IMPORTED = f"WITH {_RAW_RECORDS}, {MERGED}"

SCAN_RECENT_WORKS = f"""
    WITH {_FETCHED} SELECT ord, fetched_at, id, title, publication_date FROM retrieved
"""

LOOK_BACK_COVERAGE = f"""
    SELECT days_back, {count_if("delay <= days_back")} AS caught,
           {count_if("delay > days_back")} AS missed,
           {exact_percentage("delay <= days_back")} AS caught_percentage
    FROM (SELECT min(days) AS delay, unnest([0, 1, 2, 3, 7, 14, 30, 90, 365]) AS days_back
          FROM (SELECT {extract_id("id")} AS paper_id,
                       fetched_at::DATE - {try_parse_timestamp("publication_date")}::DATE AS days
                FROM raw_works)
          WHERE paper_id IS NOT NULL AND days >= 0 GROUP BY paper_id)
    GROUP BY days_back
"""

RELEVANCE_SCORES = (
    f"WITH {SCORED} SELECT ord, relevance_score, has_ai_topic, kept FROM scored"
)

RELEVANCE_STATS = f"""
    WITH {_FETCHED}
    SELECT fetched_at, count(r.ord) AS retrieved, {count_if("r.kept")} AS kept,
           {count_if("NOT r.kept")} AS dropped,
           100 * {count_if("r.kept")} / nullif(count(r.ord), 0) AS kept_percentage,
           min(relevance_score) FILTER (r.kept) AS min_score,
           max(relevance_score) FILTER (r.kept) AS max_score,
           avg(relevance_score) FILTER (r.kept) AS avg_score,
           {count_if("r.kept AND has_ai_topic")} AS flagged,
           {count_if("r.kept AND relevance_score >= 0.7::DOUBLE")} AS high_score
    FROM (SELECT DISTINCT fetched_at FROM raw_works) LEFT JOIN retrieved r USING (fetched_at)
    GROUP BY fetched_at
"""

FETCH_RELEVANT_WORKS = f"""
    WITH {_FETCHED}
    SELECT ord, fetched_at, run_rank, {extract_id("id")} AS paper_id, relevance_score, has_ai_topic
    FROM fetched
"""

VALIDATE_WORK_FILES = f"""
    WITH {_FILES} SELECT file_name, status, len(elements) AS record_count FROM files
"""

READ_WORK_FILES = f"""
    WITH {FILE_RECORDS}
    SELECT batch AS file_name, record_no::INT AS record_no, id, doi, title, publication_date,
           cited_by_count, primary_location.source.display_name AS journal_name,
           [k.display_name FOR k IN keywords] AS keyword_names,
           coalesce(len(authorships), 0)::INT AS authorship_count,
           coalesce(cardinality(abstract_inverted_index) > 0, false) AS has_abstract
    FROM records
"""

FLATTEN_PAPERS = f"{_IMPORTED} FROM flat"
PAPER_SUBJECTS = f"{_IMPORTED} FROM subjects"
PAPER_AUTHOR_SUMMARY = f"{_IMPORTED} FROM summaries"
EXTRACT_AUTHORS = f"{_IMPORTED} FROM record_authors"
EXTRACT_PAPER_AUTHORS = f"{_IMPORTED} FROM record_links"
ROUTE_RECORDS = f"{_IMPORTED} SELECT ord, paper_id, outcome, duplicate_of FROM routed"
UPSERT_PAPERS = f"{_IMPORTED} FROM merged_papers"
UPSERT_AUTHORS = f"{_IMPORTED} FROM merged_authors"
UPSERT_PAPER_AUTHORS = f"{_IMPORTED} FROM merged_links"

NORMALIZE_IDS = f"""{_IMPORTED},
    listed AS (
        SELECT ord, place, author_id,
               nullif(string_split(a.author.orcid, 'orcid.example/')[-1], '') AS orcid,
               [id FOR id IN ids IF id <> ''] AS institution_ids
        FROM entries
    )
    SELECT ord, paper_id, doi,
           list(author_id ORDER BY place) FILTER (author_id IS NOT NULL) AS author_ids,
           list(orcid ORDER BY place) FILTER (orcid IS NOT NULL) AS orcids,
           flatten(list(l.institution_ids ORDER BY place) FILTER (len(l.institution_ids) > 0))
               AS institution_ids
    FROM flat LEFT JOIN listed l USING (ord) GROUP BY ord, paper_id, doi
"""

REPEATED_DOIS = f"""{_IMPORTED}
    SELECT fetched_at, ord, duplicate_of FROM routed WHERE outcome = 'duplicate_doi'
"""

REJECTION_REASONS = f"""{_IMPORTED}
    SELECT fetched_at, coalesce(rule, outcome) AS reason, count(*) AS records,
           min(r.ord) AS first_ord
    FROM routed r LEFT JOIN violations v ON v.ord = r.ord AND outcome = 'constraint_violation'
    WHERE outcome <> 'accepted' GROUP BY fetched_at, reason
"""


def _upsert_counts(
    prefix: str, source_table: str, target_table: str, merge_key: str
) -> str:
    """Build a subquery that counts the target table's inserts and updates per batch."""
    return f"""(
        SELECT fetched_at, {count_if("is_insert")} AS {prefix}_inserted,
               {count_if("NOT is_insert")} AS {prefix}_updated
        FROM (SELECT fetched_at, is_stored IS NULL
                  AND row_number() OVER (PARTITION BY {merge_key} ORDER BY fetched_at, ord) = 1
                  AS is_insert
              FROM {source_table} JOIN accepted USING (ord)
              LEFT JOIN (SELECT {merge_key}, true AS is_stored FROM {target_table}) USING ({merge_key}))
        RIGHT JOIN (SELECT DISTINCT fetched_at FROM records) USING (fetched_at)
        GROUP BY fetched_at)"""


IMPORT_STATS = f"""{_IMPORTED}
    FROM (SELECT fetched_at, count(*) AS records, {count_if("outcome = 'accepted'")} AS accepted,
                 {count_if("outcome = 'duplicate_doi'")} AS duplicate_dois,
                 {count_if("outcome NOT IN ('accepted', 'duplicate_doi')")} AS failed
          FROM routed GROUP BY fetched_at)
    NATURAL JOIN {_upsert_counts("papers", "flat", "papers", "paper_id")}
    NATURAL JOIN {_upsert_counts("authors", "record_authors", "authors", "author_id")}
    NATURAL JOIN {_upsert_counts("links", "record_links", "paper_authors", "paper_id, author_id")}
    NATURAL JOIN (
        SELECT fetched_at, {count_if("outcome = 'accepted' AND year_fixed")} AS years_fixed,
               {total("if(outcome = 'accepted', values_capped, 0)")} AS values_capped,
               {count_if("outcome = 'accepted' AND lost_authors")} AS author_lists_fixed
        FROM routed JOIN flat USING (ord)
        LEFT JOIN (SELECT DISTINCT ord, lost_authors FROM entries) USING (ord)
        GROUP BY fetched_at)
"""

STALE_LINKS = f"""{_IMPORTED},
    latest AS (
        SELECT paper_id, ord, list(author_id) AS listed
        FROM record_links JOIN records USING (ord) GROUP BY paper_id, fetched_at, ord
        QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY fetched_at DESC, ord DESC) = 1
    )
    SELECT paper_id, author_id, author_position, ord, len(listed)::INT AS listed_authors
    FROM paper_authors JOIN latest USING (paper_id) WHERE NOT list_contains(listed, author_id)
"""

IMPORT_WORK_FILES = f"""
    WITH {FILE_RECORDS}, {MERGED}
    SELECT paper_id, action, doi, title, publication_year, publication_date, journal_name,
           cited_by_count, author_count, first_author_name, keywords, updated_date, ingested_at,
           (SELECT count(*) FROM merged_links l WHERE l.paper_id = p.paper_id) AS link_count
    FROM merged_papers p
"""

IMPORT_INTO_STORE = f"""
    WITH {FILE_RECORDS}, {MERGED}, ranked AS (
        SELECT author_id, cited_by_count, publication_date,
               {place("cited_by_count DESC NULLS LAST", "author_id")} AS nth
        FROM merged_links LEFT JOIN merged_papers USING (paper_id))
    SELECT author_id, display_name, count(nth) AS total_papers,
           {total("cited_by_count")} AS total_citations,
           {count_if("cited_by_count >= nth")}::INT AS h_index,
           min(publication_date) AS first_seen_date, max(publication_date) AS last_seen_date
    FROM merged_authors LEFT JOIN ranked USING (author_id) GROUP BY ALL
"""

INGEST_END_TO_END = f"""
    WITH {_FETCHED_RECORDS}, {MERGED}, {build_check_ctes("merged_papers", "merged_links")}
    SELECT 'selected' AS metric, count(*) AS amount FROM records
    UNION ALL SELECT outcome, count(ord) FROM (
        SELECT unnest(['accepted', 'missing_id', 'duplicate_doi', 'missing_title',
                       'no_valid_authors', 'constraint_violation']) AS outcome
    ) LEFT JOIN routed USING (outcome) GROUP BY outcome
    UNION ALL SELECT 'papers', count(*) FROM merged_papers
    UNION ALL SELECT 'authors', count(*) FROM merged_authors
    UNION ALL SELECT 'paper_authors', count(*) FROM merged_links
    UNION ALL SELECT 'citations', {total("cited_by_count")} FROM merged_papers
    UNION ALL SELECT 'author_citations', {total("cited_by_count")}
        FROM merged_links JOIN merged_papers USING (paper_id) JOIN merged_authors USING (author_id)
    UNION ALL SELECT 'check_' || check_id, failure_count FROM check_results
    UNION ALL SELECT 'checks_failed', {count_if("NOT passed")} FROM check_results
"""

CHECK_DAILY_BATCH = f"""
    WITH {_FETCHED_RECORDS}, {MERGED},
    batch_papers AS (FROM merged_papers WHERE action <> 'unchanged'),
    batch_links AS (FROM merged_links SEMI JOIN batch_papers USING (paper_id)),
    with_batch_dois AS (FROM merged_papers SEMI JOIN batch_papers USING (doi)),
    {build_check_ctes("batch_papers", "batch_links", "with_batch_dois")}
    FROM check_results
"""
