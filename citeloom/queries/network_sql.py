"""DuckDB SQL equivalents of the collaboration queries."""

from citeloom.queries.common_sql import place, total

COAUTHORS = f"""
    SELECT display_name, {place("count(*) DESC, display_name")} AS place,
           count(*) AS collaboration_count
    FROM paper_authors JOIN authors USING (author_id)
    WHERE author_id <> 'A90000000001'
      AND paper_id IN (SELECT paper_id FROM paper_authors WHERE author_id = 'A90000000001')
    GROUP BY display_name QUALIFY place <= 20
"""

COAUTHOR_NETWORK = """
    SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS shared_papers,
           sum(1 / (team - 1)) AS strength
    FROM (SELECT *, count(*) OVER (PARTITION BY paper_id) AS team FROM paper_authors) a
    JOIN paper_authors b USING (paper_id)
    WHERE a.author_id < b.author_id GROUP BY author_a, author_b
"""

COUNTRY_COLLABORATION = f"""
    WITH listed AS (
        SELECT DISTINCT paper_id, upper(country) AS country
        FROM (SELECT paper_id, unnest(countries) AS country FROM paper_authors) WHERE country <> ''
    )
    SELECT publication_year, a.country AS country_a, b.country AS country_b,
           count(*) AS paper_count, {total("greatest(cited_by_count, 0)")} AS citations
    FROM listed a JOIN listed b USING (paper_id) JOIN papers USING (paper_id)
    WHERE a.country < b.country GROUP BY ALL
"""
