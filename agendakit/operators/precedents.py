"""Which matters resemble matters that other agencies took up before.

Wordings are compared by their terms, rare terms counting most.  Comparing every pair would
grow with the square of the wordings, so only pairs that share one of their rarest terms meet:
what follows a common term in the order of rarity bounds what two wordings can share at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{Nd}]+"
ALIKE_FROM = 0.5
PRECEDENTS = 5


def weighted_terms(wordings: DataFrame) -> DataFrame:
    """Each wording's distinct terms: wording, term, held_by (wordings with the term) and weight.

    ``wordings`` holds distinct wordings.  A term of every wording weighs nothing and is left out.
    """
    total = wordings.count()
    terms = wordings.select("wording", F.explode(F.array_distinct(F.regexp_extract_all("wording", F.lit(TERM), 0))).alias("term"))
    held = terms.groupBy("term").agg(F.count(F.lit(1)).alias("held_by")).filter(F.col("held_by") < total)
    return terms.join(held, "term").select(
        "wording", "term", "held_by", F.pow(F.log(F.lit(float(total)) / F.col("held_by")), 2).alias("weight"))


def similar_wordings(terms: DataFrame, alike_from: float = ALIKE_FROM) -> DataFrame:
    """Pairs (wording, other, similarity) of at least ``alike_from``, in both directions and with itself.

    ``terms`` is the result of :func:`weighted_terms`; it is read several times.
    """
    least = alike_from - 1e-6  # similarity is rounded to 6 decimals before it is compared
    common_first = Window.partitionBy("wording").orderBy(F.desc("held_by"), F.desc("term"))
    ranked = (
        terms.withColumn("rest", F.sum("weight").over(common_first.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("all", F.sum("weight").over(Window.partitionBy("wording")))
        .filter(F.col("rest") >= least ** 2 * F.col("all"))
        .select("term", "wording", F.xxhash64("wording").alias("id"), "rest", "all"))
    a, b = ranked.alias("a"), ranked.alias("b")
    bound = F.least("a.rest", "b.rest") >= least * F.sqrt(F.col("a.all") * F.col("b.all"))
    # Candidates are many more than results, so they meet as hashes.  Wordings that share a hash only
    # add candidates, which the order of the wordings or their similarity rules out.
    pairs = a.join(b, (F.col("a.term") == F.col("b.term")) & (F.col("a.wording") < F.col("b.wording")) & bound).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("other_id")).distinct()

    whole = terms.groupBy("wording").agg(
        F.sort_array(F.collect_list(F.struct("held_by", "term", "weight"))).alias("terms"))
    add = lambda terms: F.aggregate(terms, F.lit(0.0), lambda total, t: total + t["weight"])
    one = whole.withColumn("id", F.xxhash64("wording"))
    other = one.select(F.col("id").alias("other_id"), F.col("wording").alias("other"), F.col("terms").alias("other_terms"))
    shared = add(F.array_intersect("terms", "other_terms"))
    alike = pairs.join(one, "id").join(other, "other_id").filter(F.col("wording") < F.col("other")).select(
        "wording", "other", F.round(shared / F.sqrt(add(F.col("terms")) * add(F.col("other_terms"))), 6).alias("similarity")
    ).filter(F.col("similarity") >= alike_from)
    same = whole.select("wording", F.col("wording").alias("other"), F.lit(1.0).alias("similarity"))
    return alike.unionByName(alike.select(F.col("other").alias("wording"), F.col("wording").alias("other"), "similarity")
                             ).unionByName(same)


def precedents(matters: DataFrame, alike: DataFrame, most: int = PRECEDENTS) -> DataFrame:
    """Each matter's most similar matters of other agencies with an earlier first date, best first.

    ``matters`` is (agency, wording, first_date), one row per agency and wording; ``alike`` is the
    result of :func:`similar_wordings`.
    """
    earlier = matters.select(F.col("agency").alias("earlier_agency"), F.col("wording").alias("earlier_wording"),
                             F.col("first_date").alias("earlier_date"))
    best = Window.partitionBy("agency", "wording").orderBy(
        F.desc("similarity"), F.desc("earlier_date"), "earlier_agency", "earlier_wording")
    return (
        matters.join(alike.withColumnRenamed("other", "earlier_wording"), "wording").join(earlier, "earlier_wording")
        .filter((F.col("earlier_agency") != F.col("agency")) & (F.col("earlier_date") < F.col("first_date")))
        .withColumn("position", F.row_number().over(best)).filter(F.col("position") <= most)
        .select("agency", "wording", "first_date", "position", "earlier_agency", "earlier_wording", "earlier_date",
                "similarity"))
