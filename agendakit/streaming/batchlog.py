"""A keyed log of micro-batch results: idempotent appends, upsert on read.

Streams here land each micro-batch's result under ``root/batch_id=N``, replacing
that folder if the batch is replayed after a failure, so a replay never adds rows.
The current table is the log reduced by key with an order that only moves forward
(latest label, earliest listing, latest response), which gives upsert semantics
without a table format that supports MERGE.

Now and then a run writes the reduced table to a folder of its own and notes, as its last
step, up to which batch it goes.  Later reads take that table and only the batches after
it, so their cost follows what has landed since.  A run that dies before the note leaves
the log as it was.  Reducing again what is already reduced changes nothing, so a replayed
batch does no harm on either side of the note.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
COMPACT_AFTER = 20
NOTES = T.StructType([T.StructField("upto", T.LongType()), T.StructField("table", T.StringType())])


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet data under ``path``, or None where nothing was written yet.

    Only a missing path counts as that; any other error is raised.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _compacted(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """The last batch in the newest reduced table, and that table's path; -1 and None without one."""
    notes = read_if_written(spark, f"{root}_compacted/notes", NOTES)
    newest = notes.orderBy(F.desc("upto"), "table").first() if notes is not None else None
    return (newest.upto, newest.table) if newest else (-1, None)


def _since(spark: SparkSession, root: str, schema: T.StructType, upto: int) -> DataFrame | None:
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    logged = read_if_written(spark, root, full)
    return None if logged is None else logged.filter(F.col(BATCH_COLUMN) > upto)


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest reduced table and all rows logged after it; empty when nothing was logged yet."""
    upto, table = _compacted(spark, root)
    logged = _since(spark, root, schema, upto)
    rows = spark.createDataFrame([], schema) if logged is None else logged.drop(BATCH_COLUMN)
    return rows if table is None else rows.unionByName(spark.read.schema(schema).parquet(table))


def compact(spark: SparkSession, root: str, schema: T.StructType, reduce: Callable[[DataFrame], DataFrame],
            after: int = COMPACT_AFTER) -> bool:
    """Write the reduced log as a table of its own once ``after`` batches have come since the last one.

    ``reduce`` keeps the log's columns, and reducing twice must equal reducing once.
    """
    upto, _ = _compacted(spark, root)
    logged = _since(spark, root, schema, upto)
    last = None if logged is None else logged.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None or last - upto < after:
        return False
    table = f"{root}_compacted/{uuid.uuid4().hex}"
    reduce(read_log(spark, root, schema)).select(schema.fieldNames()).write.parquet(table)
    spark.createDataFrame([(last, table)], NOTES).write.mode("append").parquet(f"{root}_compacted/notes")
    return True


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a restart resumes from the checkpoint."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
