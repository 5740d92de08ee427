"""DuckDB SQL equivalents of the data quality queries."""

from citeloom.queries.common_sql import (
    exact_percentage,
    count_if,
    place,
    strip_whitespace,
    total,
)
from citeloom.schemas import AUTHOR_PROFILES, PAPER_AUTHORS, PAPERS, Table


def build_check_ctes(
    papers_table: str, links_table: str, doi_table: str | None = None
) -> str:
    """Build the ``offenders`` and ``check_results`` CTEs for the given paper and link tables."""
    return f"""
    paper_checks AS (
        SELECT p.*, unnest(list_filter([
            if(title IS NULL OR replace(title, ' ', '') = '', '1.1', NULL),
            if(publication_year IS NULL AND publication_date IS NULL, '1.2', NULL),
            if(paper_id NOT IN (SELECT paper_id FROM {links_table}), '1.3', NULL),
            if(publication_year NOT BETWEEN 1900 AND 2100, '2.1', NULL),
            if(least(cited_by_count, referenced_works_count) < 0, '2.2', NULL),
            if(publication_year <> year(publication_date), '2.3', NULL),
            if(is_open_access AND oa_status IN ('closed', 'null')
               OR NOT is_open_access AND oa_status IN ('gold', 'hybrid', 'green', 'bronze'),
               '3.1', NULL),
            if(citation_percentile NOT BETWEEN 0 AND 100, '3.2', NULL),
            if(cited_by_count > 100000, '4.2', NULL),
            if(is_retracted AND updated_date > TIMESTAMP '2025-05-31', '4.3', NULL),
            if(first_author_name IS NOT NULL AND paper_id NOT IN (
                SELECT paper_id FROM {links_table} WHERE author_position = 'first'), '5.2', NULL),
            if(publication_date > DATE '2025-06-30', '6.1', NULL),
            if(ingested_at < created_date, '6.2', NULL)
        ], lambda id: id IS NOT NULL)) AS check_id
        FROM {papers_table} p
    ),
    offenders AS (
        SELECT check_id, paper_id AS offender,
               CASE WHEN check_id IN ('1.2', '1.3') THEN epoch_us(created_date)
                    WHEN check_id = '2.3' THEN abs(publication_year - year(publication_date))
                    WHEN check_id IN ('3.1', '5.2') THEN publication_year
                    WHEN check_id = '3.2' THEN (citation_percentile * 100)::BIGINT
                    WHEN check_id = '4.2' THEN cited_by_count
                    WHEN check_id = '4.3' THEN epoch_us(updated_date)
                    WHEN check_id = '6.1' THEN epoch_us(publication_date)
                    WHEN check_id = '6.2' THEN epoch_us(created_date) - epoch_us(ingested_at)
               END AS falling,
               CASE check_id WHEN '2.1' THEN publication_year WHEN '2.2' THEN cited_by_count
               END AS rising,
               if(check_id = '2.2', referenced_works_count, NULL) AS then_rising
        FROM paper_checks
        UNION ALL
        SELECT '4.1', doi, count(*), NULL, NULL FROM {doi_table or papers_table}
        GROUP BY doi HAVING count(doi) > 1
        UNION ALL
        SELECT '5.1', paper_id || '|' || author_id, epoch_us(created_at), NULL, NULL
        FROM {links_table} ANTI JOIN {papers_table} USING (paper_id)
    ),
    check_results AS (
        SELECT check_id, count(offender) AS failure_count, count(offender) = 0 AS passed
        FROM (SELECT unnest(string_split(
            '1.1 1.2 1.3 2.1 2.2 2.3 3.1 3.2 4.1 4.2 4.3 5.1 5.2 6.1 6.2', ' ')) AS check_id)
        LEFT JOIN offenders USING (check_id)
        GROUP BY check_id
    )"""


_CHECKS = build_check_ctes("papers", "paper_authors")

QUALITY_REPORT = f"WITH {_CHECKS} SELECT * FROM check_results"

QUALITY_SAMPLES = f"""
    WITH {_CHECKS}
    SELECT check_id,
           {place("falling DESC NULLS FIRST, rising, then_rising, offender", "check_id")} AS place,
           offender
    FROM offenders QUALIFY place <= 10
"""

QUALITY_SUMMARY = f"""
    WITH {_CHECKS}
    SELECT coalesce(name, 'Overall') AS category,
           count(*)::INT AS checks_run,
           {count_if("passed")}::INT AS checks_passed,
           {count_if("NOT passed")}::INT AS checks_failed,
           {total("failure_count")} AS issues,
           {exact_percentage("passed")} AS pass_percentage,
           if(bool_and(passed), 'PASS', 'FAIL') AS status
    FROM (SELECT *, ['Data Completeness', 'Data Validity', 'Business Logic', 'Data Quality',
                     'Referential Integrity', 'Timestamps & Metadata'][check_id[1]::INT] AS name
          FROM check_results)
    GROUP BY ROLLUP (name)
"""

CHECK_OFFENDERS = f"""
    WITH {_CHECKS}
    SELECT paper_id AS offender, doi, title, publication_year, publication_date,
           publication_year - year(publication_date) AS year_difference
    FROM paper_checks WHERE check_id = '2.3'
"""

PAPER_VIOLATIONS = f"""
    WITH {_CHECKS}
    SELECT paper_id, check_id, doi, title,
           CASE check_id
               WHEN '2.3' THEN publication_year - year(publication_date)
               WHEN '6.1' THEN publication_date - DATE '2025-06-30'
               WHEN '6.2' THEN (epoch_us(created_date) - epoch_us(ingested_at)) // 1000000
           END AS gap
    FROM paper_checks WHERE check_id NOT IN ('1.3', '5.2')
"""

AUTHORSHIP_GAPS = f"""
    SELECT * FROM (
        SELECT paper_id, author_count, first_author_name, count(author_id) AS link_count,
               link_count = 0 AS no_authors,
               first_author_name IS NOT NULL AND {count_if("author_position = 'first'")} = 0
                   AS no_first_author,
               coalesce(author_count <> link_count, false) AS count_mismatch
        FROM papers LEFT JOIN paper_authors USING (paper_id)
        GROUP BY paper_id, author_count, first_author_name
    ) WHERE no_authors OR no_first_author OR count_mismatch
"""

DUPLICATE_DOIS = """
    SELECT doi, count(*) AS paper_count,
           listagg(paper_id, ', ' ORDER BY paper_id) AS paper_ids,
           listagg(title, ' | ' ORDER BY paper_id) AS titles
    FROM papers GROUP BY doi HAVING count(doi) > 1
"""

SHARED_DOI_PAPERS = """
    SELECT paper_id, doi, title, count(doi) OVER (PARTITION BY doi) AS paper_count
    FROM papers QUALIFY paper_count > 1
"""

ORPHAN_LINKS = """
    SELECT paper_id, author_id, author_position, author_sequence, is_corresponding, created_at
    FROM paper_authors ANTI JOIN papers USING (paper_id)
"""

DUPLICATE_PAPER_GROUPS = rf"""
    WITH RECURSIVE keyed AS (
        SELECT paper_id, nullif(first_author_name, '') AS author,
               nullif(regexp_replace(lower(title), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '') AS title,
               nullif(nullif(regexp_replace({strip_whitespace("lower(doi)")},
                   '^(https://doi\.example/)?(doi:)?', ''), ''), '10.0000/pending') AS doi
        FROM papers
    ),
    matches AS (
        SELECT a.paper_id AS one, b.paper_id AS other FROM keyed a JOIN keyed b USING (doi)
        UNION
        SELECT a.paper_id, b.paper_id FROM keyed a JOIN keyed b USING (title, author)
    ),
    reach AS (
        SELECT one AS paper_id, other FROM matches
        UNION
        SELECT paper_id, m.other FROM reach r JOIN matches m ON m.one = r.other
    ),
    grouped AS (
        SELECT paper_id, min(other) AS group_id, count(*) AS group_size
        FROM reach GROUP BY paper_id HAVING group_size > 1
    )
    SELECT paper_id, group_id, group_size,
           {place("cited_by_count DESC NULLS LAST, paper_id", "group_id")} = 1 AS is_kept
    FROM grouped JOIN papers USING (paper_id)
"""

SPLIT_AUTHORS = f"""
    SELECT *, count(*) OVER (PARTITION BY orcid) AS profiles,
           first(author_id) OVER (PARTITION BY orcid ORDER BY papers DESC, author_id) AS main_id
    FROM (SELECT upper({strip_whitespace("orcid")}) AS orcid, author_id, display_name,
                 count(paper_id) AS papers
          FROM authors LEFT JOIN paper_authors USING (author_id) GROUP BY ALL)
    WHERE orcid <> '' QUALIFY profiles > 1
"""

JOURNAL_SPELLINGS = r"""
    SELECT journal_name, papers, count(*) OVER (PARTITION BY journal) AS spellings,
           first(journal_name) OVER (PARTITION BY journal ORDER BY papers DESC, journal_name)
               AS usual_name
    FROM (SELECT journal_name, count(*) AS papers,
                 trim(regexp_replace(lower(journal_name), '[\p{Z}\t-\r\x{85}]+', ' ', 'g'))
                     AS journal
          FROM papers GROUP BY journal_name)
    WHERE journal <> '' QUALIFY spellings > 1
"""


def _column_profile(table: Table, column: str) -> str:
    dtype = table.types[column]
    is_array = dtype.startswith("array")
    is_text = "string" in dtype
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
        if dtype == "timestamp_ntz"
        else "{}::VARCHAR"
    )
    return f"""(
        WITH counts AS (
            SELECT v, count(*) AS n
            FROM (SELECT {f"unnest({column})" if is_array else column} AS v FROM {table.name})
            WHERE v IS NOT NULL GROUP BY v)
        SELECT '{table.name}' AS table_name, '{column}' AS column_name, *
        FROM (SELECT count(*) AS row_count, count(*) - count({column}) AS null_count,
                     {count_if(f"len({column}) = 0") if is_text else 0} AS empty_count
              FROM {table.name}),
             (SELECT count(*) AS distinct_count, {cast_template.format("min(v)")} AS min_value,
                     {cast_template.format("max(v)")} AS max_value,
                     {"max(length(v))" if is_text else "NULL"} AS max_length,
                     if(100 * max(n) >= sum(n), {cast_template.format("first(v ORDER BY n DESC, v)")},
                        NULL) AS top_value,
                     if(100 * max(n) >= sum(n), max(n), NULL) AS top_count
              FROM counts))"""


# Same rows as ``profile_store``, but with exact distinct counts.
EXACT_COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile(table, column)
    for table in (PAPERS, AUTHOR_PROFILES, PAPER_AUTHORS)
    for column in table.columns
)
