"""Streams equal their batch versions across batch splits, late files and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from agendakit.operators import portal as po
from agendakit.sources.tables import scan_manifest


def land(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in random row order, one file per call of the returned step."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        yield lambda p=p: shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode(
            "append").parquet(folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compacted_log_is_read_from_the_table_on(spark, monkeypatch):
    """Twelve invented batches: after compaction old batches aren't read, and a crash on the way loses nothing."""
    from agendakit.streaming import batchlog

    root = tempfile.mkdtemp(prefix="log-") + "/log"
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.IntegerType())])
    keep = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    now = lambda: {tuple(r) for r in keep(batchlog.read_log(spark, root, schema)).collect()}
    assert not batchlog.compact(spark, root, schema, keep, after=1)
    for n in range(10):
        batchlog.append_batch(spark.createDataFrame([(n % 3, n), (7, -n)], schema), root, n)
    want = {(0, 9), (1, 7), (2, 8), (7, 0)}
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", None)  # dies after the table is written, before it is noted
        with pytest.raises(TypeError):
            batchlog.compact(spark, root, schema, keep, after=10)
    assert now() == want and not batchlog.compact(spark, root, schema, keep, after=11)
    assert batchlog.compact(spark, root, schema, keep, after=10) and now() == want
    batchlog.append_batch(spark.createDataFrame([(0, 9), (7, -9)], schema), root, 9)  # the last batch is replayed
    batchlog.append_batch(spark.createDataFrame([(1, 50)], schema), root, 10)
    assert now() == {(0, 9), (1, 50), (2, 8), (7, 0)}
    batches = {f.split("batch_id=")[1].split("/")[0] for f in
               [r[0] for r in batchlog.read_log(spark, root, schema).select(F.input_file_name()).distinct().collect()]
               if "batch_id=" in f}
    assert batches == {"10"}
