"""What earlier runs read from stored pages, kept so that a page is parsed again only if it changed.

A store holds one row per page and content: a key of both and the rows read from it.  Each
of its rows is whole by itself, so a run that dies while adding some costs the next run no
more than parsing the others again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.streaming.batchlog import read_if_written


def read_once(pages: DataFrame, store: str, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``read`` finds on ``pages``, parsing only pages whose content ``store`` doesn't know.

    ``read`` gives rows with their page's ``fetch_id``; the others of their columns must follow from
    the page's agency, key and text alone.  A store belongs to one such function.
    Fetches of a page with equal text are parsed once.
    """
    content = F.sha2(F.to_json(F.struct("agency", "page_key", "html")), 256)
    keyed = pages.select("fetch_id", content.alias("content"))
    known = read_if_written(pages.sparkSession, store)
    unknown = keyed if known is None else keyed.join(known.select("content"), "content", "left_anti")
    chosen = unknown.groupBy("content").agg(F.min("fetch_id").alias("fetch_id"))
    rows = read(pages.join(chosen, "fetch_id", "left_semi"))
    columns = [c for c in rows.columns if c != "fetch_id"]
    # A page without rows is stored too, with an empty list.
    found = rows.groupBy("fetch_id").agg(F.collect_list(F.struct(*columns)).alias("found"))
    none = F.array().cast(found.schema["found"].dataType)
    chosen.join(found, "fetch_id", "left").select("content", F.coalesce("found", none).alias("found")).write.mode(
        "append").parquet(store)
    stored = pages.sparkSession.read.parquet(store).dropDuplicates(["content"])
    return keyed.join(stored, "content").select("fetch_id", F.inline("found"))
