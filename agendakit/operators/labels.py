"""Annotators' answers: final line labels, churn, training splits and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ["agency", "agenda_id", "line_no"]
DOC = ["agency", "agenda_id"]

# Line classes in score order: score k (1..5) means CLASSES[k - 1].
CLASSES = ["meeting_heading", "section_heading", "item_heading", "item_text", "other_text"]


def score_class(score: F.Column) -> F.Column:
    """The class name of a score 1..5; null or anything else gives null."""
    out = F.lit(None).cast("string")
    for k, name in reversed(list(enumerate(CLASSES, 1))):
        out = F.when(score == k, F.lit(name)).otherwise(out)
    return out


def line_labels(events: DataFrame) -> DataFrame:
    """The final answer per line: latest ``labeled_at``, then greatest ``event_no``.

    A plain grouped ``max`` of a struct, so it combines map-side before the shuffle.
    """
    final = events.groupBy(*LINE).agg(F.max(F.struct("labeled_at", "event_no", "score")).alias("f"))
    cls = score_class(F.col("f.score"))
    return final.select(
        *LINE, F.col("f.score").alias("score"), cls.alias("label_class"),
        *[F.coalesce((F.col("f.score") == k).cast("int"), F.lit(0)).alias(name)
          for k, name in enumerate(CLASSES, 1)],
    )


def collapse_labels(df: DataFrame) -> F.Column:
    """The class of five 0/1 indicator columns; the last one set wins, none gives null."""
    out = F.lit(None).cast("string")
    for name in CLASSES:
        out = F.when(F.col(name) == 1, F.lit(name)).otherwise(out)
    return out


def label_corrections(events: DataFrame) -> DataFrame:
    """Per agency: lines labelled, lines answered twice or more, changed and invalid finals."""
    per_line = events.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("labeled_at", "event_no", "score")).alias("first"),
        F.max(F.struct("labeled_at", "event_no", "score")).alias("last"),
    )
    first, last = F.col("first.score"), F.col("last.score")
    changed = ~first.eqNullSafe(last)
    invalid = last.isNull() | (last < 1) | (last > 5)
    return per_line.groupBy("agency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("relabelled"),
        F.count(F.when(changed, 1)).alias("changed"),
        F.count(F.when(invalid, 1)).alias("invalid_final"),
    )


def labelled_lines(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("label_class").isNotNull()).select(*LINE, "label_class")


def stratified_split(labels: DataFrame, test_share: float = 0.33, seed: int = 7) -> DataFrame:
    """Mark about ``test_share`` of each (agency, class) group as test lines.

    Lines are ordered inside their group by a seeded hash of the line key, so the
    choice depends only on the seed and the data, not on row order or partitioning.
    The first ``round(test_share * n)`` lines of each group are test lines.
    """
    lab = labelled_lines(labels)
    key_hash = F.xxhash64(F.lit(seed), *LINE)
    w = Window.partitionBy("agency", "label_class").orderBy(key_hash, *LINE)
    n = F.count(F.lit(1)).over(Window.partitionBy("agency", "label_class"))
    return (
        lab.withColumn("_r", F.row_number().over(w))
        .withColumn("_n", n)
        .withColumn("is_test", F.col("_r") <= F.round(F.col("_n") * test_share))
        .drop("_r", "_n")
    )


def balanced_weights(labels: DataFrame) -> DataFrame:
    """Weight each labelled line by n / (k x n_c) within its agency.

    The per-class counts are a tiny table (agencies x 5 classes), joined back on the
    class key.
    """
    lab = labelled_lines(labels)
    per_class = lab.groupBy("agency", "label_class").agg(F.count(F.lit(1)).alias("n_c"))
    per_agency = per_class.groupBy("agency").agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k"))
    weights = per_class.join(per_agency, "agency").select(
        "agency", "label_class", (F.col("n") / (F.col("k") * F.col("n_c"))).cast("double").alias("weight"))
    return lab.join(F.broadcast(weights), ["agency", "label_class"]).select(*LINE, "label_class", "weight")


def labelled_agendas(events: DataFrame) -> DataFrame:
    """The distinct agendas that have at least one annotation."""
    return events.select(*DOC).distinct()


def pick_training_agendas(routes: DataFrame, manifest: DataFrame, events: DataFrame,
                          wanted: int = 3) -> DataFrame:
    """First, middle and last eligible agendas to label, for layout agencies short of labels.

    Eligible rows are downloaded, unscanned manifest rows in manifest order.  With n
    of them, positions 0, n div 2 and n - 1 are taken (each once), then agendas that
    already have labels are dropped.  Agencies with ``wanted`` labelled agendas or
    more get no rows.
    """
    layout = routes.filter(F.col("flow") == "layout").select(F.col("agency_id").alias("agency"))
    done = labelled_agendas(events)
    counts = done.groupBy("agency").agg(F.count(F.lit(1)).alias("labelled"))
    short = layout.join(counts, "agency", "left").filter(F.coalesce("labelled", F.lit(0)) < wanted).select("agency")
    eligible = manifest.filter(F.col("downloaded") & ~F.col("scanned")).join(short, "agency", "left_semi")
    w = Window.partitionBy("agency").orderBy("manifest_no")
    ranked = (eligible.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("agency"))))
    picked = ranked.filter((F.col("position") == 0) | (F.col("position") == F.floor(F.col("n") / 2))
                           | (F.col("position") == F.col("n") - 1))
    return picked.join(done, DOC, "left_anti").select("agency", "agenda_id", "position")
