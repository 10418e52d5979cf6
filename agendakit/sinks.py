"""Writers for job outputs: line tables, nested agendas, manifest snapshots, rejects.

Every writer targets a folder the caller names (normally a fresh run folder under
the cluster's shared folder) and returns a DataFrame that reads the written data
back, so later steps and callers read the materialised output instead of
recomputing its lineage.  Saved state is never rewritten in place: a manifest
update is a new snapshot folder, and the snapshot that was read stays untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and read it back with its schema."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_json_records(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write one JSON record per row (null fields kept) and read it back with its schema."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return df.sparkSession.read.schema(df.schema).json(path).select(*df.columns)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Layout or classed lines, partitioned by agency so one agency's files are pruned by path."""
    return write_parquet(lines, path, ["agency"])


def write_agendas(agendas: DataFrame, path: str) -> DataFrame:
    """One JSON record per meeting, partitioned by agency."""
    return write_json_records(agendas, path, ["agency"])


def write_snapshot(manifest: DataFrame, path: str) -> DataFrame:
    """A new manifest snapshot; the folder must be new for each run."""
    return write_parquet(manifest, path)


def write_rejects(rejects: DataFrame, path: str) -> DataFrame:
    """Rows set aside with a reason, kept apart from the clean output."""
    return write_parquet(rejects, path)
