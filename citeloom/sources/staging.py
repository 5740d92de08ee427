"""Staging area between fetch and import, holding each run's selected works as UTF-8 JSON Lines.

Each run is stored in a ``run=<timestamp>`` partition. Unlike a single JSON array, its files are
written and read in parallel, so every record stores its rank within the run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.schemas import RAW_WORKS, ddl
from citeloom.sources.paths import SharedPath
from citeloom.sources.tables import UNLIMITED_JSON_SIZE_OPTIONS

# Maps the columns added by the fetch job to their field names in the staged files.
_ANNOTATION_COLUMNS = {
    "run_rank": "_run_rank",
    "relevance_score": "_ai_relevance_score",
    "has_ai_topic": "_has_ai_field",
}
_STAGED_TYPES = {
    **RAW_WORKS.types,
    "_run_rank": "bigint",
    "_ai_relevance_score": "double",
    "_has_ai_field": "boolean",
}
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_staged(works: DataFrame, runs: DataFrame, folder: str) -> None:
    """Write ranked and scored works to a new staging folder.

    ``runs`` lists every ``fetched_at``. A run with no selected works gets an empty marker file to
    distinguish it from a run that never happened.
    """
    staged_df = works.withColumnsRenamed(_ANNOTATION_COLUMNS).select(
        *_STAGED_TYPES, _run_name()
    )
    staged_df.write.options(**_JSON_OPTIONS).partitionBy("run").json(folder)
    root = SharedPath(works.sparkSession, folder)
    expected_partitions = {
        f"run={run}" for (run,) in runs.select(_run_name()).toLocalIterator()
    }
    for name in expected_partitions.difference(root.names()):
        (root / name / "empty.json").create_text("")


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Read a whole staging folder or a single run's partition, failing on malformed records."""
    reader = spark.read.schema(ddl(_STAGED_TYPES)).options(
        **_JSON_OPTIONS,
        **UNLIMITED_JSON_SIZE_OPTIONS,
        mode="FAILFAST",
        recursiveFileLookup="true",
    )
    return reader.json(folder).withColumnsRenamed(
        {new: old for old, new in _ANNOTATION_COLUMNS.items()}
    )


def read_in_rank_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read staged works for import with rank as ``ord``, so each DOI's top record sorts first."""
    ranked_df = read_staged(spark, folder).withColumn("ord", F.col("run_rank"))
    return ranked_df.select(*RAW_WORKS.columns)


def _run_name() -> Column:
    timestamp_str = F.substring(
        F.col("fetched_at").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    return F.translate(timestamp_str, " :", "_-").alias("run")
