"""Tables that a job writes between its steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agendakit.session import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    This cuts the lineage: later steps read the table, so a lost executor costs a few
    tasks, not the whole history.  The shuffle files of the write are dropped as soon as
    it ends, since nothing reads them again.  The table stays until the shared folder is
    cleared, because the caller's result may still depend on it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
