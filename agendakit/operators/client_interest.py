"""Which agenda items matter to a client, learned from what analysts reported to them.

Every report record is an example: the wording of its item, and for each client whether
the analyst gave the item a priority.  One text model per client (the client list is
short and fixed) weighs one- and two-word terms.  Few records name a given client, so
both answers carry the same total weight in a fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.functions.text import line_terms
from agendakit.operators.reports import DEFAULT_CLIENTS

TERM_BUCKETS = 1 << 18
HELD_OUT_SHARE = 5  # one report in so many measures the models
FLAG_FROM = 0.5


def examples(records: DataFrame, priorities: DataFrame, matched: DataFrame,
             clients: tuple[str, ...] = DEFAULT_CLIENTS) -> DataFrame:
    """One row per report record and client: the item's terms and whether it mattered (``label`` 1 or 0).

    The wording is that of the matched agenda item, else the record's own.  Whole reports
    are held out, because one report repeats its subjects.
    """
    key = ["report_file", "record_no"]
    pairs = F.array(*[F.struct(F.lit(c).alias("client"),
                               F.col(f"priority_{c}").isNotNull().cast("double").alias("label")) for c in clients])
    return (
        records.select(*key, "item_name").join(priorities, key).join(matched.select(*key, "item_text"), key, "left")
        .select("report_file", "record_no", F.inline(pairs),
                line_terms(F.coalesce("item_text", "item_name"), max_n=2).alias("terms"),
                (F.pmod(F.crc32("report_file"), F.lit(HELD_OUT_SHARE)) == 0).alias("held_out")))


def fit_client(rows: DataFrame) -> PipelineModel | None:
    """The model of one client's examples, or None when they all have the same label."""
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("label") == 1, F.lit(1 / counts[1.0])).otherwise(F.lit(1 / counts[0.0]))
    stages = [HashingTF(inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True),
              LogisticRegression(weightCol="weight", regParam=0.01, standardization=False)]
    return Pipeline(stages=stages).fit(rows.withColumn("weight", weight * sum(counts.values()) / 2))


def flagged(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``terms``) with the ``score`` of mattering to the model's client."""
    if model is None:
        return rows.withColumn("score", F.lit(0.0))
    return model.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias("score"))


def flag_quality(scored: DataFrame) -> DataFrame:
    """Per client over scored examples: F1 of the flags, of flagging every item, and of flagging none (0)."""
    hit, flag = F.col("label") == 1, F.col("score") >= FLAG_FROM
    counts = scored.groupBy("client").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(hit).alias("positive"), F.count_if(flag).alias("flagged"),
        F.count_if(hit & flag).alias("right"))

    def f1(right: str, found: str) -> F.Column:
        return F.coalesce(F.try_divide(2 * F.col(right), F.col("positive") + F.col(found)), F.lit(0.0))

    return counts.select("client", "records", "positive", "flagged", f1("right", "flagged").alias("f1"),
                         f1("positive", "records").alias("f1_flag_all"))
