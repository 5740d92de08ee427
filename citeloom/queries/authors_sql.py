"""DuckDB reference SQL for the author queries."""

from citeloom.queries.common_sql import exact_ratio, count_if, place, total

_METRICS = f"""
    WITH ranked AS (
        SELECT author_id, p.paper_id AS stored_id, cited_by_count, publication_date,
               {place("cited_by_count DESC NULLS LAST", "author_id")} AS nth
        FROM paper_authors LEFT JOIN papers p USING (paper_id)
    ),
    metrics AS (
        SELECT author_id, display_name, orcid, primary_institution, primary_country,
               count(nth) AS total_papers, count(stored_id) AS paper_count,
               {total("cited_by_count")} AS total_citations,
               {count_if("cited_by_count >= nth")}::INT AS h_index,
               min(publication_date) AS first_seen_date, max(publication_date) AS last_seen_date
        FROM authors LEFT JOIN ranked USING (author_id) GROUP BY ALL
    )"""
_CITATIONS_PER_PAPER = exact_ratio("total_citations", "total_papers", 2)

AUTHOR_METRICS = f"""{_METRICS}
    SELECT author_id, total_papers, total_citations, first_seen_date, last_seen_date FROM metrics
"""

AUTHOR_H_INDEX = f"{_METRICS} SELECT author_id, paper_count, h_index FROM metrics"

AUTHOR_PRODUCTIVITY = f"""{_METRICS}
    SELECT author_id, display_name, orcid, total_papers, total_citations, h_index,
           {_CITATIONS_PER_PAPER} AS avg_citations_per_paper, primary_institution, primary_country,
           first_seen_date, last_seen_date,
           (date_diff('year', first_seen_date, last_seen_date) + 1)::INT AS years_active
    FROM metrics SEMI JOIN paper_authors USING (author_id)
"""

_AUTHORSHIPS = """
    SELECT paper_id, author_id, display_name, orcid, institution_names, countries
    FROM paper_authors JOIN authors USING (author_id)"""

FIRST_AUTHORS = f"{_AUTHORSHIPS} WHERE author_position = 'first'"
CORRESPONDING_AUTHORS = f"{_AUTHORSHIPS} WHERE is_corresponding"

TOP_AUTHORS = f"""{_METRICS}
    SELECT author_id, {place("total_citations DESC, total_papers DESC, author_id")} AS place,
           display_name AS author, total_papers AS papers, total_citations AS citations, h_index,
           ifnull(primary_institution, 'Unknown') AS institution,
           ifnull(primary_country, 'Unknown') AS country, orcid
    FROM metrics SEMI JOIN paper_authors USING (author_id) QUALIFY place <= 30
"""

TOP_INSTITUTIONS = f"""
    SELECT institution, {place("sum(t.citations) DESC, institution")} AS place,
           {total("t.papers")} AS papers, {total("t.citations")} AS citations
    FROM ({TOP_AUTHORS}) t WHERE institution <> 'Unknown'
    GROUP BY institution ORDER BY 2 LIMIT 10
"""

AUTHOR_LEADERBOARDS = f"""{_METRICS}
    SELECT board, author_id,
           {place("if(board = 'papers', total_papers, total_citations) DESC, author_id", "board")}
               AS place,
           display_name, total_papers, total_citations, {_CITATIONS_PER_PAPER} AS avg_citations,
           primary_institution
    FROM (SELECT *, unnest(['papers', 'citations']) AS board FROM metrics) QUALIFY place <= 20
"""

INTERNATIONAL_AUTHORS = f"""
    SELECT author_id, {place("distinct_countries DESC, author_id")} AS place, display_name,
           total_papers, distinct_countries
    FROM (SELECT author_id, count(*) AS total_papers,
                 list_unique(flatten(list(countries)))::BIGINT AS distinct_countries
          FROM paper_authors GROUP BY author_id)
    JOIN authors USING (author_id) WHERE distinct_countries > 1 QUALIFY place <= 20
"""

TOP_CORRESPONDING_AUTHORS = f"""
    SELECT author_id, {place("corresponding_papers DESC, author_id")} AS place, display_name,
           corresponding_papers, total_papers
    FROM (SELECT author_id, count(*) AS total_papers,
                 {count_if("is_corresponding")} AS corresponding_papers
          FROM paper_authors GROUP BY author_id)
    JOIN authors USING (author_id) WHERE corresponding_papers > 0 QUALIFY place <= 20
"""

RISING_STARS = f"""
    SELECT author_id, {place("citations DESC, author_id")} AS place, display_name, first_date,
           paper_count, citations
    FROM (SELECT author_id, min(publication_date) AS first_date, count(*) AS paper_count,
                 {total("greatest(cited_by_count, 0)")} AS citations
          FROM paper_authors JOIN papers USING (paper_id)
          WHERE publication_date <= DATE '2025-06-30' GROUP BY author_id)
    JOIN authors USING (author_id)
    WHERE first_date >= DATE '2023-07-01' AND paper_count >= 2 QUALIFY place <= 20
"""

AUTHORS_BY_COUNTRY = f"""{_METRICS}
    SELECT if(primary_country <> '', primary_country, 'Unknown') AS country,
           count(*) AS author_count, {total("total_papers")} AS authorships,
           max(h_index) AS best_h_index
    FROM metrics SEMI JOIN paper_authors USING (author_id) GROUP BY country
"""

INSTITUTION_RANKINGS = f"""
    WITH listed AS (
        SELECT unnest(institution_ids) AS institution_id, paper_id, author_id, is_open_access,
               greatest(cited_by_count, 0) AS cited
        FROM paper_authors JOIN papers USING (paper_id)
    ),
    output AS (
        SELECT institution_id, count(*) AS paper_count, {total("cited")} AS citations,
               {count_if("cited >= nth")}::INT AS h_index, {count_if("is_open_access")} AS oa_papers
        FROM (SELECT *, {place("cited DESC", "institution_id")} AS nth
              FROM (SELECT DISTINCT * EXCLUDE (author_id) FROM listed WHERE institution_id <> ''))
        GROUP BY institution_id
    )
    SELECT institution_id, rank() OVER (ORDER BY citations DESC) AS place, paper_count,
           author_count, citations, h_index, oa_papers
    FROM output JOIN (
        SELECT institution_id, count(DISTINCT author_id) AS author_count FROM listed GROUP BY ALL
    ) USING (institution_id)
"""

PAPERS_BY_AUTHOR = f"""
    SELECT paper_id, {place("publication_date DESC NULLS FIRST, paper_id")}::BIGINT AS place,
           title, publication_year, publication_date, journal_name, cited_by_count,
           author_position, is_corresponding
    FROM paper_authors JOIN papers USING (paper_id) WHERE author_id = 'A90000000001'
"""


def _most_frequent(column: str, alias: str) -> str:
    return f"""(
        SELECT author_id, first({alias} ORDER BY n DESC, {alias}) AS {alias}, max(n) AS links
        FROM (SELECT author_id, {alias}, count(DISTINCT paper_id) AS n
              FROM (SELECT author_id, paper_id, unnest({column}) AS {alias} FROM paper_authors)
              WHERE {alias} <> '' GROUP BY author_id, {alias})
        GROUP BY author_id)"""


AUTHOR_MODAL_AFFILIATION = f"""
    SELECT author_id, institution, ifnull(i.links, 0) AS institution_links,
           country, ifnull(c.links, 0) AS country_links
    FROM authors
    LEFT JOIN {_most_frequent("institution_names", "institution")} i USING (author_id)
    LEFT JOIN {_most_frequent("countries", "country")} c USING (author_id)
"""

AFFILIATION_LOOKUP = """
    SELECT paper_id, author_id, author_position,
           list_has_any(countries, ['XC', 'XD']) IS TRUE AS by_country,
           list_contains(institution_ids, 'I70000000001') IS TRUE AS by_institution
    FROM paper_authors WHERE by_country OR by_institution
"""

AFFILIATION_LOOKUP_INDEXED = AFFILIATION_LOOKUP

AFFILIATION_HISTORY = """
    WITH observations AS (
        SELECT author_id, publication_date, paper_id,
               [i FOR i IN institution_ids IF i <> ''][1] AS institution_id
        FROM paper_authors JOIN papers USING (paper_id)
        WHERE publication_date IS NOT NULL AND institution_id IS NOT NULL
    ),
    starts AS (
        SELECT *, row_number() OVER timeline AS nth, count(*) OVER (PARTITION BY author_id) AS n
        FROM observations
        WINDOW timeline AS (PARTITION BY author_id ORDER BY publication_date, paper_id)
        QUALIFY institution_id IS DISTINCT FROM lag(institution_id) OVER timeline
    )
    SELECT author_id, row_number() OVER spells AS spell_no, institution_id,
           publication_date AS valid_from, lead(publication_date) OVER spells AS valid_to,
           coalesce(lead(nth) OVER spells, n + 1) - nth AS paper_count
    FROM starts WINDOW spells AS (PARTITION BY author_id ORDER BY nth)
"""

AUTHORSHIP_ROLES = f"""
    SELECT author_id, count(*) AS paper_count, {count_if("team = 1")} AS solo_papers,
           {count_if("team > 1 AND author_position = 'first'")} AS first_papers,
           {count_if("team > 1 AND author_position = 'middle'")} AS middle_papers,
           {count_if("team > 1 AND author_position = 'last'")} AS last_papers,
           paper_count - solo_papers - first_papers - middle_papers - last_papers AS other_papers,
           {count_if("is_corresponding")} AS corresponding_papers, avg(team) AS avg_team_size
    FROM (SELECT *, count(*) OVER (PARTITION BY paper_id) AS team FROM paper_authors)
    GROUP BY author_id
"""

AUTHOR_EXPERTISE = f"""
    SELECT author_id, primary_topic AS topic,
           {place("count(*) DESC, primary_topic", "author_id")} AS place, count(*) AS paper_count,
           count(*) / sum(count(*)) OVER (PARTITION BY author_id) AS topic_share
    FROM paper_authors JOIN papers USING (paper_id) WHERE primary_topic <> ''
    GROUP BY author_id, primary_topic QUALIFY place <= 3
"""
