"""Report-flow queries over a folder of stored tables.

Analysts' weekly reports (.docx) become typed paragraphs, then one record per agenda
item with the meeting date and the priority each client gave it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendakit import sinks
from agendakit.operators import reports as rp
from agendakit.session import new_run_dir
from agendakit.sources import reports as src
from agendakit.sources.tables import Tables


def _typed(t: Tables) -> DataFrame:
    return rp.type_paragraphs(src.report_paragraphs(src.scan_report_docs(t.report_docs)))


def records_of(t: Tables) -> DataFrame:
    """One record per heading of every readable report."""
    return rp.report_records(_typed(t))


def report_paragraphs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered paragraphs of every report; unreadable files go to a quarantine table."""
    out = out_dir or new_run_dir(spark, "report_paragraphs")
    scanned = sinks.write_parquet(src.scan_report_docs(Tables(spark, tables_dir).report_docs), f"{out}/scan")
    sinks.write_rejects(src.report_rejects(scanned), f"{out}/quarantine")
    return src.report_paragraphs(scanned)


def type_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(Tables(spark, tables_dir)).select("report_file", "para_no", "line_type")


def report_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report records written as JSON under their report key; fields before any heading
    are written to a reject table."""
    out = out_dir or new_run_dir(spark, "report_records")
    typed = _typed(Tables(spark, tables_dir))
    records = rp.report_records(typed)
    keyed = records.withColumn("report_key", rp.report_key(F.col("report_file")))
    written = sinks.write_json_records(keyed, f"{out}/records", ["report_key"])
    sinks.write_rejects(rp.field_rejects(typed), f"{out}/rejects")
    return written.select(*records.columns)


def report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.report_dates(_typed(Tables(spark, tables_dir)))


def report_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.report_priorities(records_of(Tables(spark, tables_dir)))


def report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.report_keys(Tables(spark, tables_dir).report_docs)


def client_priority_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = records_of(Tables(spark, tables_dir))
    return rp.client_priority_summary(records, rp.report_priorities(records))


def priority_records(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(records with priorities and report key, rejects of unreadable files and stray fields)."""
    scanned = src.scan_report_docs(t.report_docs)
    typed = rp.type_paragraphs(src.report_paragraphs(scanned))
    records = rp.report_records(typed)
    out = (records.join(rp.report_priorities(records), ["report_file", "record_no"])
           .withColumn("report_key", rp.report_key(F.col("report_file"))))
    rejects = src.report_rejects(scanned).select(
        "report_file", F.lit(None).cast("int").alias("para_no"), "reason").unionByName(
        rp.field_rejects(typed).select("report_file", "para_no", "reason"))
    return out, rejects


def report_priority_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write report records as JSON under their report key, rejects apart, and return the written records.

    Output goes to a fresh folder under the cluster's shared folder unless
    ``out_dir`` is given; the returned DataFrame reads the written records back.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "reports")
    records, rejects = priority_records(t)
    (records.repartition("report_key").write.mode("overwrite")
     .option("ignoreNullFields", "false").partitionBy("report_key").json(f"{out_dir}/records"))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return spark.read.schema(records.drop("report_key").schema.add("report_key", "string")).json(
        f"{out_dir}/records")
