"""DuckDB reference SQL for the store queries."""

from citeloom.queries.common_sql import extract_id, count_if, too_long, total
from citeloom.queries.quality_sql import DUPLICATE_PAPER_GROUPS
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS

DEPLOY_STORE = f"""
    WITH known AS (FROM paper_authors SEMI JOIN authors USING (author_id))
    SELECT 'papers' AS object_name, 'table' AS object_type, 40 AS column_count,
           count(*) AS row_count FROM papers
    UNION ALL SELECT 'authors', 'table', 12, count(*) FROM authors
    UNION ALL SELECT 'paper_authors', 'table', 10, count(*) FROM paper_authors
    UNION ALL SELECT 'first_authors', 'view', 6, {count_if("author_position = 'first'")} FROM known
    UNION ALL SELECT 'corresponding_authors', 'view', 6, {count_if("is_corresponding")} FROM known
    UNION ALL SELECT 'author_productivity', 'view', 12, count(DISTINCT author_id) FROM known
"""

REFRESH_CITATIONS = """
    WITH latest AS (
        SELECT paper_id,
               first(title ORDER BY received_at, update_id) FILTER (title IS NOT NULL) AS title,
               last(coalesce(cited_by_count, 0) ORDER BY received_at, update_id) AS cited_by_count,
               last(updated_date ORDER BY received_at, update_id) AS updated_date,
               max(received_at) AS ingested_at
        FROM citation_updates WHERE paper_id IS NOT NULL AND coalesce(cited_by_count, 0) >= 0
        GROUP BY paper_id
    )
    SELECT paper_id, 'unchanged' AS action, title, cited_by_count, updated_date, ingested_at
    FROM papers ANTI JOIN latest USING (paper_id)
    UNION ALL
    SELECT paper_id, 'updated', p.title, u.cited_by_count, u.updated_date, u.ingested_at
    FROM papers p JOIN latest u USING (paper_id)
    UNION ALL
    SELECT paper_id, 'inserted', title, cited_by_count, updated_date, ingested_at
    FROM latest ANTI JOIN papers USING (paper_id) WHERE title IS NOT NULL
"""

CASCADE_DELETE = f"""
    WITH entities AS (
        SELECT 'paper' AS entity, paper_id AS entity_id FROM papers
        UNION ALL SELECT 'author', author_id FROM authors
    ),
    deleted AS (FROM entities INTERSECT SELECT entity, {extract_id("entity_id")} FROM removals),
    link_ends AS (
        SELECT unnest(['paper', 'author']) AS entity, unnest([paper_id, author_id]) AS entity_id,
               paper_id IN (SELECT entity_id FROM deleted WHERE entity = 'paper')
               OR author_id IN (SELECT entity_id FROM deleted WHERE entity = 'author') AS gone
        FROM paper_authors
    )
    SELECT entity, entity_id, {count_if("NOT gone")} AS links_left,
           {count_if("gone")} AS links_removed
    FROM (FROM entities EXCEPT FROM deleted) LEFT JOIN link_ends USING (entity, entity_id)
    GROUP BY entity, entity_id
"""

ENFORCE_CONSTRAINTS = f"""
    WITH paper_faults AS (
        SELECT paper_id AS row_key, 'not_null' AS rule FROM papers WHERE title IS NULL
        UNION ALL SELECT paper_id, 'too_long' FROM papers WHERE {too_long(PAPERS)}
        UNION ALL SELECT paper_id, 'valid_year' FROM papers
            WHERE publication_year NOT BETWEEN 1900 AND 2100
        UNION ALL SELECT paper_id, 'valid_citation_count' FROM papers WHERE cited_by_count < 0
        UNION ALL SELECT paper_id, 'valid_reference_count' FROM papers
            WHERE referenced_works_count < 0
    ),
    author_faults AS (
        SELECT author_id AS row_key, 'too_long' AS rule FROM authors WHERE {too_long(AUTHORS)}
    ),
    links AS (SELECT *, paper_id || '|' || author_id AS link_key FROM paper_authors),
    link_faults AS (
        SELECT link_key, 'too_long' FROM links WHERE {too_long(PAPER_AUTHORS)}
        UNION ALL SELECT link_key, 'valid_sequence' FROM links WHERE author_sequence < 1
        UNION ALL SELECT link_key, 'paper_fk' FROM links WHERE paper_id NOT IN (
            SELECT paper_id FROM papers EXCEPT SELECT row_key FROM paper_faults)
        UNION ALL SELECT link_key, 'author_fk' FROM links WHERE author_id NOT IN (
            SELECT author_id FROM authors EXCEPT SELECT row_key FROM author_faults)
    )
    SELECT 'papers' AS table_name, * FROM paper_faults
    UNION ALL SELECT 'authors', * FROM author_faults
    UNION ALL SELECT 'paper_authors', * FROM link_faults
"""


def _merged_links(key: str, id_mapping_sql: str, order_by: str) -> str:
    """Build SQL that remaps each link's ``key`` to its ``kept_id`` and deduplicates the links."""
    return f"""
    WITH members AS ({id_mapping_sql}),
    moved AS (
        SELECT l.* REPLACE (coalesce(kept_id, l.{key}) AS {key}), l.{key} AS from_{key}
        FROM paper_authors l LEFT JOIN members USING ({key})
    ),
    links AS (
        SELECT *, count(*) OVER (PARTITION BY paper_id, author_id) AS links_merged FROM moved
        QUALIFY row_number() OVER (PARTITION BY paper_id, author_id ORDER BY {order_by}) = 1
    ),
    ranked AS (
        SELECT author_id, cited_by_count, row_number() OVER (
            PARTITION BY author_id ORDER BY cited_by_count DESC NULLS LAST) AS place
        FROM links LEFT JOIN papers USING (paper_id) SEMI JOIN authors USING (author_id)
    ),
    metrics AS (
        SELECT author_id, count(*) AS total_papers, {total("cited_by_count")} AS total_citations,
               ({count_if("cited_by_count >= place")})::INT AS h_index
        FROM ranked GROUP BY author_id
    )
    SELECT paper_id, author_id, from_{key}, links_merged, author_position, author_sequence,
           is_corresponding, institution_ids, total_papers, total_citations, h_index
    FROM links LEFT JOIN metrics USING (author_id)
    """


MERGE_DUPLICATE_PAPERS = _merged_links(
    "paper_id",
    f"""SELECT paper_id, max(paper_id) FILTER (is_kept) OVER (PARTITION BY group_id) AS kept_id
        FROM ({DUPLICATE_PAPER_GROUPS})""",
    "from_paper_id <> paper_id, from_paper_id",
)

MERGE_SPLIT_AUTHORS = _merged_links(
    "author_id",
    """SELECT author_id, first(author_id) OVER (
           PARTITION BY orcid ORDER BY count(paper_id) DESC, author_id) AS kept_id
       FROM authors LEFT JOIN paper_authors USING (author_id)
       WHERE replace(orcid, ' ', '') <> '' GROUP BY author_id, orcid""",
    "author_sequence NULLS LAST, from_author_id",
)

REPAIR_STORE = f"""
    WITH teams AS (
        SELECT paper_id, count(*) AS links, {count_if("author_position = 'first'")} AS firsts,
               first(author_id ORDER BY author_sequence NULLS LAST, author_id) AS earliest
        FROM paper_authors SEMI JOIN authors USING (author_id) GROUP BY paper_id
    ),
    mended AS (
        SELECT paper_id,
               coalesce(year(publication_date), publication_year)::INT AS publication_year,
               least(coalesce(cited_by_count, 0), 100000) AS cited_by_count,
               least(coalesce(referenced_works_count, 0), 10000) AS referenced_works_count,
               coalesce(links, author_count)::INT AS author_count, coalesce(links, 0) AS link_count,
               if(first_author_name <> '' AND firsts = 0, earliest, NULL) AS promoted_author_id
        FROM papers LEFT JOIN teams USING (paper_id)
    )
    SELECT m.*, promoted_author_id IS NOT NULL
               OR m.publication_year IS DISTINCT FROM p.publication_year
               OR m.cited_by_count IS DISTINCT FROM p.cited_by_count
               OR m.referenced_works_count IS DISTINCT FROM p.referenced_works_count
               OR m.author_count IS DISTINCT FROM p.author_count AS repaired
    FROM mended m JOIN papers p USING (paper_id)
"""

INSTITUTIONS_OF_LINKS = """
    WITH listed AS (
        SELECT (paper_id, author_id) AS link, unnest(institution_ids) AS institution_id,
               unnest(if(len(institution_ids) = len(institution_names), institution_names, []))
                   AS name,
               list_distinct([upper(c) FOR c IN countries IF c <> '']) AS places
        FROM {links}
    ),
    names AS (
        SELECT institution_id, name, count(DISTINCT link) AS links
        FROM listed WHERE name <> '' GROUP BY institution_id, name
        QUALIFY row_number() OVER (PARTITION BY institution_id ORDER BY links DESC, name) = 1
    ),
    homes AS (
        SELECT institution_id, places[1] AS country, count(DISTINCT link) AS votes
        FROM listed WHERE len(places) = 1 GROUP BY institution_id, country
        QUALIFY row_number() OVER (PARTITION BY institution_id ORDER BY votes DESC, country) = 1
    ),
    totals AS (
        SELECT institution_id, count(DISTINCT link) AS affiliation_count
        FROM listed WHERE institution_id <> '' GROUP BY institution_id
    )
    SELECT institution_id, name AS display_name, country, coalesce(links, 0) AS name_links,
           affiliation_count
    FROM totals LEFT JOIN names USING (institution_id) LEFT JOIN homes USING (institution_id)
"""

NORMALIZE_INSTITUTIONS = INSTITUTIONS_OF_LINKS.format(links="paper_authors")

SQL_QUERY = """
    SELECT publication_year, count(DISTINCT paper_id) AS paper_count,
           count(DISTINCT author_id) AS author_count, max(cited_by_count) AS max_citations
    FROM paper_authors JOIN authors USING (author_id) JOIN papers USING (paper_id)
    WHERE author_position = 'first' AND list_contains(countries, 'XB')
      AND publication_year >= 2020 AND contains(title, '''s')
    GROUP BY publication_year
"""

MERGE_JOURNAL_SPELLINGS = r"""
    WITH spellings AS (
        SELECT journal_name, count(*) AS papers,
               trim(regexp_replace(lower(journal_name), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) AS journal
        FROM papers GROUP BY journal_name
    ), journals AS (
        SELECT journal_name, sum(papers) OVER whole AS size, count(*) OVER whole AS spellings,
               first(journal_name) OVER (whole ORDER BY papers DESC, journal_name) AS usual
        FROM spellings WHERE journal <> '' WINDOW whole AS (PARTITION BY journal)
    )
    SELECT paper_id, coalesce(usual, p.journal_name) AS journal_name,
           p.journal_name AS from_journal_name, (usual <> p.journal_name) IS TRUE AS renamed,
           size::BIGINT AS journal_papers, spellings AS spellings_merged
    FROM papers p LEFT JOIN journals j ON p.journal_name = j.journal_name
"""
