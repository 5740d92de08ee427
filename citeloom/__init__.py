"""Ingest, validate and analyse scholarly publication metadata with PySpark.

``functions`` provides column expressions, ``operators`` and ``learning`` provide DataFrame
transformations, ``sources`` handles I/O, ``plans`` and ``streaming`` compose end-to-end jobs, and
``queries`` runs each of them on a directory of Parquet tables.
"""

__version__ = "0.1.0"
