"""Table schemas and scans of the stored meeting-document tables.

Each table is read with an explicit schema, so a drifting file fails loudly instead of
being silently re-typed, and Catalyst can prune columns and push filters into the
Parquet scan.  Callers pass the folder that holds the tables; nothing here names a
fixed location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PT = T.DecimalType(9, 3)
DOC = [T.StructField("agency", T.StringType()), T.StructField("agenda_id", T.StringType())]

SCHEMAS: dict[str, T.StructType] = {
    "agencies": T.StructType([
        T.StructField("agency_id", T.StringType()),
        T.StructField("agency_type", T.StringType()),
        T.StructField("agenda_type", T.StringType()),
        T.StructField("boarddocs_code", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
        T.StructField("url_base", T.StringType()),
    ]),
    "manifest": T.StructType([
        T.StructField("manifest_no", T.LongType()),
        T.StructField("agency", T.StringType()),
        T.StructField("agenda_id", T.StringType()),
        T.StructField("meeting_date", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("downloaded", T.BooleanType()),
        T.StructField("scanned", T.BooleanType()),
        T.StructField("parsed", T.BooleanType()),
        T.StructField("boarddocs_id", T.StringType()),
        T.StructField("meeting_title", T.StringType()),
        T.StructField("meeting_title_raw", T.StringType()),
    ]),
    "responses": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "html_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("agency", T.StringType()),
        T.StructField("page_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]),
    "page_sizes": T.StructType(DOC + [
        T.StructField("page_no", T.IntegerType()),
        T.StructField("width", PT),
        T.StructField("height", PT),
    ]),
    "shapes": T.StructType(DOC + [
        T.StructField("page_no", T.IntegerType()),
        T.StructField("shape_no", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("width", PT),
        T.StructField("height", PT),
        T.StructField("top", PT),
        T.StructField("bottom", PT),
        T.StructField("y0", PT),
        T.StructField("y1", PT),
    ]),
    "glyphs": T.StructType(DOC + [
        T.StructField("page_no", T.IntegerType()),
        T.StructField("glyph_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("fontname", T.StringType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("x0", PT),
        T.StructField("top", PT),
        T.StructField("bottom", PT),
    ]),
    "label_events": T.StructType([
        T.StructField("event_no", T.LongType()),
        T.StructField("agency", T.StringType()),
        T.StructField("agenda_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("labeled_at", T.TimestampNTZType()),
    ]),
    "report_docs": T.StructType([
        T.StructField("report_file", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "line_files": T.StructType([
        T.StructField("line_file", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def landed_files(tables_dir: str, name: str) -> str:
    """Path pattern of a table's landed Parquet files, for a file stream to watch.

    It matches the table's file and any further files landed beside it under the
    same name prefix (``name-0001.parquet`` ...).
    """
    return os.path.join(tables_dir, f"{name}*.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, path).glyphs``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def scan_agencies(agencies: DataFrame) -> DataFrame:
    """The agency registry, every value as stored except that a null alias list is empty."""
    return agencies.select(
        "agency_id", "agency_type", "agenda_type", "boarddocs_code",
        F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"),
        "url_base",
    )


def parse_mdy(col) -> F.Column:
    """An ``MM-dd-yyyy`` text as a date; anything else gives null."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date(text, "MM-dd-yyyy"))


def scan_manifest(manifest: DataFrame) -> DataFrame:
    """Saved meeting state with a typed date, false for missing flags and the flow of each row."""
    return manifest.select(
        "manifest_no", "agency", "agenda_id",
        parse_mdy("meeting_date").alias("meeting_date"),
        "url",
        F.coalesce("downloaded", F.lit(False)).alias("downloaded"),
        F.coalesce("scanned", F.lit(False)).alias("scanned"),
        F.coalesce("parsed", F.lit(False)).alias("parsed"),
        "boarddocs_id", "meeting_title", "meeting_title_raw",
        F.when(F.col("boarddocs_id").isNotNull(), "portal").otherwise("layout").alias("flow"),
    )
