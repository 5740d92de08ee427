"""Canonical forms of work, author and institution ids, DOIs and ORCIDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import null_if_empty_string, strip

DOI_SCHEME = "doi:"


def last_segment(url: Column | str) -> Column:
    """Return the substring after the last slash, or the whole string if there is no slash."""
    return F.substring_index(url, "/", -1)


def bare_id(url: Column | str) -> Column:
    """Extract the id from a URL, returning null if it is empty."""
    return null_if_empty_string(last_segment(url))


def strip_doi_url(doi: Column, url_prefix: str) -> Column:
    """Strip the URL prefix from a DOI for storage, preserving case and whitespace."""
    return null_if_empty_string(_remove_prefix(doi, url_prefix))


def strip_orcid_url(orcid: Column, url_prefix: str) -> Column:
    """Strip the URL prefix from an ORCID, returning null if the result is empty."""
    return null_if_empty_string(F.substring_index(orcid, url_prefix, -1))


def doi_key(doi: Column | str, url_prefix: str) -> Column:
    """Build the key used to compare DOIs within a batch."""
    return _remove_prefix(_remove_prefix(strip(F.lower(doi)), url_prefix), DOI_SCHEME)


def normalize_doi(doi: Column | str, url_prefix: str) -> Column:
    """Lowercase and trim a DOI, removing the URL prefix and scheme only at the start."""
    prefix_pattern = rf"\A(?:\Q{url_prefix}\E)?(?:{DOI_SCHEME})?"
    return null_if_empty_string(
        F.regexp_replace(strip(F.lower(doi)), prefix_pattern, "")
    )


def _remove_prefix(text: Column, prefix: str) -> Column:
    """Remove all occurrences of a prefix if the text starts with it, as sources may repeat it."""
    return F.when(text.startswith(prefix), F.replace(text, F.lit(prefix))).otherwise(
        text
    )
