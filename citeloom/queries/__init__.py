"""Entry points that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<name>.parquet``. It may also be a store if the query
reads only papers, authors and links. Queries that write take an optional ``output`` folder and
default to the shared scratch folder. Each ``*_sql`` module defines DuckDB reference SQL for the
matching query module, and the tests compare the results of the two.

The defaults below are specific to the sample corpus; the jobs themselves do not depend on them.
"""

import inspect
from collections.abc import Callable
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from citeloom.settings import ImportSettings, QualitySettings, Settings
from citeloom.sources.scratch import scratch_folder

TODAY = date(2025, 6, 30)
AUTHOR = "https://works.example/A90000000001"
SETTINGS = Settings(
    imports=ImportSettings(
        doi_prefix="https://doi.example/", orcid_prefix="orcid.example/"
    ),
    quality=QualitySettings(today=TODAY),
)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder scoped to the Spark application."""
    return output or scratch_folder(spark, "output")


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
