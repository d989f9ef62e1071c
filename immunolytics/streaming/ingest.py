"""Incremental staging of landing extract files with exactly-once file accounting.

Each extract is a file stream over a landing folder: files named
``<table>*.parquet``, and the files in folders of such a name, belong to that
extract, in any arrival order. The sink is
Spark's Parquet file sink, whose commit log together with the query's
checkpoint makes every file staged exactly once: a stop and restart from the
same checkpoint resumes with the files not yet taken, and a batch that was
interrupted mid-write is never visible twice to readers of the staging folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from immunolytics.schemas import RAW_SCHEMAS, RAW_TABLES


def stream_stage(
    spark: SparkSession,
    landing_dir: str,
    staging_root: str,
    checkpoint_root: str,
    tables: tuple[str, ...] = RAW_TABLES,
    max_files_per_trigger: int = 1000,
) -> dict[str, str]:
    """Stage every file that has landed so far, then stop (an ``availableNow`` run per extract).

    The per-extract queries run side by side and are all awaited.
    """
    out = {}
    queries = []
    for t in tables:
        source = (
            spark.readStream.schema(RAW_SCHEMAS[t])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{landing_dir}/{t}*.parquet")
        )
        query = (
            source.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_root}/{t}")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(f"{staging_root}/{t}")
        )
        queries.append(query)
        out[t] = f"{staging_root}/{t}"
    for query in queries:
        query.awaitTermination()
    return out
