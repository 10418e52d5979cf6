"""Analysts' report documents (.docx) read into an ordered paragraph table.

A .docx file is a zip archive whose ``word/document.xml`` holds the body.  Each
``w:p`` element is a paragraph; its text is the concatenation of its ``w:t``
elements, entities decoded and nothing stripped, so blank paragraphs stay as ''.
The only Python here is one Arrow-batched ``mapInPandas`` pass over the files with
the standard library's ``zipfile`` and ``ElementTree``; every later step is a
Spark expression.  A file that cannot be read gives one reject row with a reason
instead of paragraphs.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
import xml.etree.ElementTree as ET
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The WordprocessingML namespace of paragraph and text elements.
W_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
BODY_PART = "word/document.xml"

SCAN_SCHEMA = T.StructType([
    T.StructField("report_file", T.StringType()),
    T.StructField("para_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])


def docx_paragraphs(content: bytes) -> tuple[list[str], str | None]:
    """The paragraph texts of one .docx file, or a reason it cannot be read."""
    if content is None:
        return [], "no_content"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            if BODY_PART not in z.namelist():
                return [], "no_document_xml"
            xml = z.read(BODY_PART)
    except (zipfile.BadZipFile, OSError, EOFError, ValueError):
        return [], "not_a_zip"
    except zlib.error:
        return [], "damaged_zip"
    except (RuntimeError, NotImplementedError):  # a password or an unknown compression method
        return [], "locked_zip"
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return [], "bad_xml"
    texts = ["".join(t.text or "" for t in p.iter(W_NS + "t")) for p in root.iter(W_NS + "p")]
    return texts, None


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        names, nos, texts, reasons = [], [], [], []
        for name, content in zip(files["report_file"], files["content"]):
            paras, reason = docx_paragraphs(content)
            if reason is not None:
                names.append(name)
                nos.append(None)
                texts.append(None)
                reasons.append(reason)
                continue
            names.extend([name] * len(paras))
            nos.extend(range(len(paras)))
            texts.extend(paras)
            reasons.extend([None] * len(paras))
        yield pd.DataFrame({"report_file": names, "para_no": pd.array(nos, dtype="Int32"),
                            "text": texts, "reject_reason": reasons})


def scan_report_docs(report_docs: DataFrame) -> DataFrame:
    """Paragraph rows and reject rows of every report file, in one pass.

    Paragraph rows have a null ``reject_reason``; a reject row has a null
    ``para_no``.  Files are independent, so this is a narrow step with no shuffle.
    """
    return report_docs.select("report_file", "content").mapInPandas(_scan, SCAN_SCHEMA)


def report_paragraphs(scanned: DataFrame) -> DataFrame:
    return scanned.filter(F.col("reject_reason").isNull()).select("report_file", "para_no", "text")


def report_rejects(scanned: DataFrame) -> DataFrame:
    return scanned.filter(F.col("reject_reason").isNotNull()).select(
        "report_file", F.col("reject_reason").alias("reason"))
