"""Formatting features of layout lines: the fourteen 0/1 flags and the clean font name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendakit.functions import text as tx

DOC = ["agency", "agenda_id"]
N_BUCKETS = 6  # insets ranked 0..4 get their own bucket, the rest share bucket 5

FLAG_COLUMNS = [
    "uppercase", "starts_with_number", "starts_with_subnumber", "starts_with_roman_numeral",
    "starts_with_enum_letter", "includes_time", "font_bold", "font_italic",
] + [f"indent_bucket_{k}" for k in range(N_BUCKETS)]


def clean_font(font: F.Column) -> F.Column:
    """Font name after its subset prefix (the last '+') with every 'MT' removed."""
    return F.replace(F.substring_index(font, "+", -1), F.lit("MT"), F.lit(""))


def indent_buckets(lines: DataFrame) -> DataFrame:
    """Rank each agenda's distinct insets (dense, from 0) and bucket lines by rank.

    One window per agenda over its lines (an agenda is bounded by its document), so
    the lines are read once; a self-join to the distinct insets would make Spark
    build the lines twice.
    """
    w = Window.partitionBy(*DOC).orderBy("left_inset")
    return lines.withColumn(
        "bucket", F.least(F.dense_rank().over(w) - 1, F.lit(N_BUCKETS - 1)).cast("int"))


def line_features(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Lines with ``font_clean`` and the 14 flags added.

    Flags are read from the text stripped of Unicode white space.  ``strict`` swaps
    in the stricter Roman-numeral, letter and time patterns.
    """
    s = tx.strip_unicode(F.col("text"))
    font = clean_font(F.col("font_name"))
    bucketed = indent_buckets(lines)
    return bucketed.select(
        "*",
        font.alias("font_clean"),
        tx.uppercase_flag(s).alias("uppercase"),
        tx.flag(s, tx.NUMBER).alias("starts_with_number"),
        tx.flag(s, tx.SUBNUMBER).alias("starts_with_subnumber"),
        tx.flag(s, tx.STRICT_ROMAN if strict else tx.ROMAN).alias("starts_with_roman_numeral"),
        tx.flag(s, tx.STRICT_LETTER if strict else tx.LETTER).alias("starts_with_enum_letter"),
        tx.flag(s, tx.STRICT_TIME if strict else tx.TIME).alias("includes_time"),
        F.coalesce(F.lower(font).contains("bold").cast("int"), F.lit(0)).alias("font_bold"),
        F.coalesce(F.lower(font).contains("italic").cast("int"), F.lit(0)).alias("font_italic"),
        *[F.coalesce((F.col("bucket") == k).cast("int"), F.lit(0)).alias(f"indent_bucket_{k}")
          for k in range(N_BUCKETS)],
    )
