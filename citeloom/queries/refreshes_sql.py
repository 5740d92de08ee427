"""DuckDB SQL equivalents of the incremental index refreshes, expressed as full rebuilds."""

from citeloom.queries.ingest_sql import FILE_RECORDS, MERGED
from citeloom.queries.store_sql import INSTITUTIONS_OF_LINKS

REFRESH_INSTITUTIONS = f"""
    WITH {FILE_RECORDS}, {MERGED} FROM ({INSTITUTIONS_OF_LINKS.format(links="merged_links")})
"""
