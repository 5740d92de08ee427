"""DuckDB reference SQL for the fuzzy author search."""

from citeloom.queries.common_sql import place, words


def _trigrams(from_clause: str, key: str, text: str) -> str:
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {key}) AS size FROM (
            SELECT DISTINCT {key}, unnest(flatten([
                [substr('  ' || word || ' ', i, 3) FOR i IN range(1, length(word) + 2)]
                FOR word IN {words(text)}])) AS trigram
            FROM {from_clause}))"""


FUZZY_AUTHOR_SEARCH = f"""
    SELECT search_id, author_id, {place("similarity DESC, author_id", "search_id")} AS place,
           display_name, similarity
    FROM (SELECT search_id, author_id, count(*) / (q.size + a.size - count(*)) AS similarity
          FROM {_trigrams("search_requests WHERE kind = 'author'", "search_id", "search_text")} q
          JOIN {_trigrams("authors", "author_id", "display_name")} a USING (trigram)
          GROUP BY search_id, author_id, q.size, a.size)
    JOIN authors USING (author_id) WHERE similarity >= 0.3::DOUBLE QUALIFY place <= 10
"""
