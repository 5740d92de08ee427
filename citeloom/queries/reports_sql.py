"""DuckDB reference SQL for the report queries."""

from citeloom.queries.authors_sql import TOP_AUTHORS, TOP_INSTITUTIONS
from citeloom.queries.common_sql import (
    chart_percentage,
    exact_mean,
    exact_percentage,
    count_if,
    place,
    total,
)

_AVG_CITATIONS = exact_mean("cited_by_count")
_OPEN_ACCESS_COUNT = count_if("is_open_access")

OVERVIEW_METRICS = f"""
    SELECT count(*) AS total_papers, (SELECT count(*) FROM authors) AS total_authors,
           {total("cited_by_count")} AS total_citations,
           ifnull({exact_mean("if(cited_by_count > 0, cited_by_count, NULL)")}, 0) AS avg_citations,
           ifnull({exact_percentage("is_open_access")}, 0) AS open_access_ratio,
           {count_if("publication_date >= DATE '2025-05-31'")} AS recent_papers
    FROM papers
"""

PUBLICATION_TRENDS = f"""
    SELECT month, {place("month")} AS place, * EXCLUDE (month)
    FROM (SELECT date_trunc('month', publication_date)::DATE AS month, count(*) AS paper_count,
                 {_AVG_CITATIONS} AS avg_citations, {_OPEN_ACCESS_COUNT} AS oa_papers,
                 {chart_percentage("is_open_access")} AS oa_percentage
          FROM papers WHERE publication_date >= DATE '2023-07-01'
          GROUP BY 1 ORDER BY 1 DESC LIMIT 24)
"""

CITATION_TRENDS = f"""
    SELECT publication_year, count(*) AS paper_count, {total("cited_by_count")} AS citations,
           {_AVG_CITATIONS} AS avg_citations, {exact_percentage("cited_by_count = 0")} AS uncited_percentage
    FROM papers WHERE publication_year IS NOT NULL AND cited_by_count >= 0 GROUP BY publication_year
"""

TOP_JOURNALS = f"""
    SELECT journal_name AS journal, {place("count(*) DESC, journal_name")} AS place,
           count(*) AS paper_count, {_AVG_CITATIONS} AS avg_citations, {_OPEN_ACCESS_COUNT} AS oa_papers,
           {exact_percentage("is_open_access")} AS oa_percentage
    FROM papers WHERE journal <> '' GROUP BY journal HAVING paper_count >= 3 QUALIFY place <= 20
"""

JOURNAL_COUNTS = f"""
    SELECT {place("count(*) DESC, journal_name NULLS LAST")} AS place, journal_name,
           count(*) AS papers, avg(cited_by_count) AS avg_citations
    FROM papers GROUP BY journal_name QUALIFY place <= 20
"""

PUBLISHER_ROLLUP = f"""
    SELECT CASE grouping(publisher, journal_name)
               WHEN 0 THEN 'journal' WHEN 1 THEN 'publisher' ELSE 'all' END AS grain,
           publisher, journal_name, count(*) AS paper_count, {total("cited_by_count")} AS citations,
           {_OPEN_ACCESS_COUNT} AS oa_papers, {count_if("is_retracted")} AS retracted_papers,
           median(cited_by_count::DOUBLE) AS median_citations
    FROM papers GROUP BY ROLLUP (publisher, journal_name)
"""

GEOGRAPHIC_DISTRIBUTION = f"""
    SELECT first_country AS country, {place("count(*) DESC, first_country")} AS place,
           count(*) AS paper_count, count(DISTINCT author_id) AS unique_authors,
           {_AVG_CITATIONS} AS avg_citations, {_OPEN_ACCESS_COUNT} AS oa_papers,
           if(place <= 15, {chart_percentage("is_open_access")}, NULL) AS oa_percentage
    FROM papers LEFT JOIN (FROM paper_authors WHERE author_position = 'first') USING (paper_id)
    WHERE country <> '' GROUP BY country HAVING paper_count >= 3 QUALIFY place <= 25
"""

RECENT_PAPERS = f"""
    SELECT paper_id,
           {place("publication_date DESC, cited_by_count DESC NULLS FIRST, paper_id")} AS place,
           title, ifnull(journal_name, 'Unknown Journal') AS journal, publication_date,
           cited_by_count AS citations, is_open_access AS open_access,
           ifnull(first_country, 'Unknown') AS country
    FROM papers WHERE publication_date IS NOT NULL QUALIFY place <= 15
"""

OPEN_ACCESS_BY_YEAR = """
    SELECT publication_year, oa_status, count(*) AS paper_count FROM papers GROUP BY ALL
"""

TOP_CITED_PER_YEAR = f"""
    SELECT paper_id, publication_year,
           {place("cited_by_count DESC NULLS FIRST, paper_id", "publication_year")} AS place,
           title, journal_name, cited_by_count
    FROM papers WHERE publication_year IS NOT NULL QUALIFY place <= 10
"""

HIGH_FWCI_PAPERS = f"""
    SELECT paper_id, {place("fwci DESC, paper_id")} AS place, title, journal_name, fwci,
           cited_by_count
    FROM papers WHERE fwci >= 1.5 QUALIFY place <= 50
"""

FIRST_AUTHOR_PAPERS = f"""
    SELECT paper_id, author_id,
           {place("cited_by_count DESC NULLS FIRST, paper_id, author_id")} AS place,
           title, display_name AS first_author, journal_name, publication_year, cited_by_count
    FROM paper_authors JOIN papers USING (paper_id) JOIN authors USING (author_id)
    WHERE author_position = 'first' QUALIFY place <= 20
"""

_LARGEST_TOPICS = f"""
    WITH largest AS (
        SELECT primary_topic AS topic, {place("count(*) DESC, primary_topic")} AS place,
               count(*) AS paper_count, {_AVG_CITATIONS} AS avg_citations,
               {count_if("has_ai_field")} AS ai_papers,
               {exact_percentage("has_ai_field")} AS ai_percentage
        FROM papers WHERE topic <> '' GROUP BY topic HAVING paper_count >= 2 QUALIFY place <= 25
    )"""

RESEARCH_TOPICS = f"""{_LARGEST_TOPICS}
    SELECT *, {place("avg_citations DESC NULLS LAST, place")} AS place_by_citations,
           {place("ai_percentage DESC, place")} AS place_by_ai, {place("topic")} AS place_by_name
    FROM largest
"""

TOPIC_HIGHLIGHTS = f"""{_LARGEST_TOPICS}
    SELECT list_name, topic, nth AS place, paper_count, avg_citations, ai_percentage
    FROM (SELECT *, 'ai_focused_topics' AS list_name, {place("place")} AS nth
          FROM largest WHERE ai_percentage > 50
          UNION ALL
          SELECT *, 'high_impact_topics', {place("avg_citations DESC NULLS LAST, place")}
          FROM largest)
    WHERE nth <= 10
"""

AI_FOCUS_SHARE = f"""{_LARGEST_TOPICS}
    SELECT {total("paper_count")} AS topic_papers, {total("t.ai_papers")} AS ai_papers,
           ifnull(100 * sum(t.ai_papers) / sum(paper_count), 0) AS ai_percentage
    FROM largest t WHERE place <= 8
"""

TOPIC_GROWTH = f"""
    SELECT topic, month, {count_if("age = 0")} AS paper_count,
           {count_if("age BETWEEN 0 AND 11")} AS last_12_months,
           {count_if("age BETWEEN 12 AND 23")} AS previous_12_months,
           (last_12_months - previous_12_months) / nullif(previous_12_months, 0) AS growth
    FROM (SELECT *, date_diff('month', publication_date, month) AS age
          FROM (SELECT primary_topic AS topic, publication_date, unnest(generate_series(
                    DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month
                FROM papers WHERE topic <> ''))
    GROUP BY topic, month
"""

TOPIC_CONCEPTS = f"""
    SELECT primary_topic AS topic, concept, count(DISTINCT paper_id) AS paper_count,
           {count_if("nth = 1")} AS leading_papers
    FROM (SELECT *, unnest([top_concept_1, top_concept_2, top_concept_3]) AS concept,
                 unnest([1, 2, 3]) AS nth FROM papers)
    WHERE topic <> '' AND concept <> '' GROUP BY topic, concept
"""

CITATION_IMPACT = """
    SELECT paper_id, count(*) OVER cohort AS cohort_size,
           cited_by_count / nullif(avg(cited_by_count) OVER cohort, 0) AS relative_impact,
           100 * (rank() OVER (cohort ORDER BY cited_by_count) - 1) / cohort_size
               AS cohort_percentile
    FROM papers WHERE primary_topic <> '' AND publication_year IS NOT NULL AND cited_by_count >= 0
    WINDOW cohort AS (PARTITION BY primary_topic, publication_year)
"""

CITATION_GAINS = """
    SELECT paper_id, report_day, reports, citations,
           citations::BIGINT - coalesce(
               lag(citations) OVER (PARTITION BY paper_id ORDER BY report_day), cited_by_count
           ) AS gain
    FROM (SELECT paper_id, updated_date::DATE AS report_day, count(*) AS reports,
                 last(cited_by_count ORDER BY updated_date, update_id) AS citations
          FROM (SELECT DISTINCT * FROM citation_updates)
          WHERE paper_id IS NOT NULL AND updated_date IS NOT NULL AND cited_by_count >= 0
          GROUP BY paper_id, report_day)
    LEFT JOIN papers USING (paper_id)
"""

DASHBOARD_REFRESH = f"""
    SELECT 'overview_metrics' AS panel, 1 AS place, 'all' AS label, total_papers AS amount
        FROM ({OVERVIEW_METRICS})
    UNION ALL SELECT 'publication_trends', place, month::VARCHAR, paper_count
        FROM ({PUBLICATION_TRENDS})
    UNION ALL SELECT 'top_journals', place, journal, paper_count FROM ({TOP_JOURNALS})
    UNION ALL SELECT 'research_topics', place, topic, paper_count FROM ({RESEARCH_TOPICS})
    UNION ALL SELECT list_name, place, topic, paper_count FROM ({TOPIC_HIGHLIGHTS})
    UNION ALL SELECT 'ai_focus_share', 1, 'all', ai_papers FROM ({AI_FOCUS_SHARE})
    UNION ALL SELECT 'geographic_distribution', place, country, paper_count
        FROM ({GEOGRAPHIC_DISTRIBUTION})
    UNION ALL SELECT 'top_authors', place, author_id, citations FROM ({TOP_AUTHORS})
    UNION ALL SELECT 'top_institutions', place, institution, citations FROM ({TOP_INSTITUTIONS})
    UNION ALL SELECT 'recent_papers', place, paper_id, citations FROM ({RECENT_PAPERS})
"""
