"""DuckDB reference SQL that computes the streaming jobs' final results in batch."""

from citeloom.queries.common_sql import extract_id, place, total
from citeloom.queries.ingest_sql import (
    FILE_RECORDS,
    MERGED,
    SCORED,
    try_parse_timestamp,
)

STREAM_INGEST = f"""
    WITH {FILE_RECORDS}, {MERGED}
    SELECT author_id, display_name, orcid, primary_institution, primary_country,
           count(paper_id) AS total_papers, {total("cited_by_count")} AS total_citations,
           max(publication_date) AS last_seen_date
    FROM merged_authors LEFT JOIN merged_links USING (author_id)
    LEFT JOIN merged_papers USING (paper_id) GROUP BY ALL
"""

STREAM_RELEVANT_COUNTS = f"""
    WITH {SCORED}
    SELECT {try_parse_timestamp("publication_date")}::DATE AS publication_day,
           ifnull(topics[1].display_name, 'Unknown') AS topic, count(*) AS deliveries,
           count(DISTINCT {extract_id("id")}) AS works, max(fetched_at) AS last_fetched_at
    FROM scored WHERE kept AND {extract_id("id")} IS NOT NULL AND publication_day IS NOT NULL
    GROUP BY publication_day, topic
"""

STREAM_AUTHOR_CITATIONS = f"""
    SELECT author_id, {total("coalesce(reported, cited_by_count)")} AS total_citations,
           count(reported) AS papers_refreshed
    FROM paper_authors JOIN papers USING (paper_id) LEFT JOIN (
        SELECT paper_id, last(cited_by_count ORDER BY updated_date, update_id) AS reported
        FROM citation_updates WHERE updated_date IS NOT NULL AND cited_by_count >= 0
        GROUP BY paper_id
    ) USING (paper_id)
    GROUP BY author_id
"""

STREAM_RETRACTION_ALERTS = f"""
    SELECT paper_id, ord, fetched_at, p.paper_id IS NOT NULL AS in_store,
           cited_by_count AS stored_citations
    FROM (SELECT {extract_id("id")} AS paper_id, ord, fetched_at FROM raw_works WHERE is_retracted)
    LEFT JOIN papers p USING (paper_id)
    WHERE paper_id IS NOT NULL AND is_retracted IS NOT TRUE
    QUALIFY {place("fetched_at, ord", "paper_id")} = 1
"""
