"""Report parsing on a small .docx built here (all names and texts are made up for the test)."""

import io
import zipfile
from xml.sax.saxutils import escape

from agendakit.operators import reports as rp
from agendakit.sources import reports as src

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def docx(paragraphs):
    body = "".join("<w:p>" + "".join(f'<w:r><w:t xml:space="preserve">{escape(run)}</w:t></w:r>' for run in p)
                   + "</w:p>" for p in paragraphs)
    xml = f'<?xml version="1.0"?><w:document xmlns:w="{W}"><w:body>{body}</w:body></w:document>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


PARAS = [
    ["Agenda Number: 9"],                                    # a field before any heading
    ["Weekly report"],
    ["Oak Board: Adopt budget (for WPUSA yellow, ", "SBLC blue)"],
    [],
    ["Agenda Item Name:  Adopt the budget "],
    ["Agenda Number: 4.2"],
    ["Public entity: Oak Unified"],
    ["Date/time/location item will be heard: Sept. 8, 2015, 6 p.m."],
    ["Pine: Hear report (for all blue)"],
    [],
    ["Agenda Item Names: Two items"],
    ["Date/time/location item will be heard: Sept 8, 2015"],
    ["Date/time/location item will be heard: September 9, 2015"],
    ["Elm: Review & report"],
    ["x"],
    ["Item Name: Third"],
    ["Date/time/location item will be heard: Feb 30, 2015"],
]


def reports_df(spark):
    return spark.createDataFrame(
        [("AgendaReport_2015Sep8_AB12.docx", docx(PARAS)), ("notes.docx", b"not a zip")],
        "report_file string, content binary")


def test_paragraphs_types_records_and_priorities(spark):
    scanned = src.scan_report_docs(reports_df(spark))
    rejects = src.report_rejects(scanned).collect()
    assert [(r.report_file, r.reason) for r in rejects] == [("notes.docx", "not_a_zip")]
    paras = src.report_paragraphs(scanned)
    texts = [r.text for r in paras.orderBy("para_no").collect()]
    assert texts[2] == "Oak Board: Adopt budget (for WPUSA yellow, SBLC blue)" and texts[3] == ""
    typed = rp.type_paragraphs(paras)
    kinds = [r.line_type for r in typed.orderBy("para_no").collect()]
    assert kinds[:9] == ["number", "text", "heading", "text", "name", "number", "agency", "date_time", "heading"]
    assert kinds[13] == "heading"
    records = {r.record_no: r for r in rp.report_records(typed).collect()}
    assert len(records) == 3
    assert (records[0].item_name, records[0].item_number, records[0].agency) == ("Adopt the budget", "4.2",
                                                                                 "Oak Unified")
    assert str(records[0].meeting_date) == "2015-09-08"
    assert records[1].item_name == "Agenda Item Names: Two items"
    assert str(records[1].meeting_date) == "2015-09-09"
    assert records[2].meeting_date is None and records[2].item_number == ""
    pri = {r.record_no: r for r in rp.report_priorities(rp.report_records(typed)).collect()}
    assert (pri[0].priority_wpusa, pri[0].priority_sblc, pri[0].priority_ibew) == ("yellow", "blue", None)
    assert {pri[1].priority_wpusa, pri[1].priority_unite} == {"blue"}
    assert pri[2].priority_wpusa is None
    assert [r.para_no for r in rp.field_rejects(typed).collect()] == [0]


def test_report_keys(spark):
    df = spark.createDataFrame([("AgendaReport_2013Dec13_JS8.docx",), ("Weekly report 2014Dec3 X final.docx",),
                                ("AgendaReport_misc.docx",)], "report_file string")
    got = [r.report_key for r in rp.report_keys(df).collect()]
    assert got == ["2013Dec13", "2014Dec3", "misc"]


def test_client_priority_summary_counts_records(spark, data_dir):
    import os
    from collections import Counter

    from agendakit.plans import reports

    tables_dir = os.path.join(data_dir, "sf0.1")
    records = {(r.report_file, r.record_no): r.agency for r in reports.report_records(spark, tables_dir).collect()}
    want = Counter()
    for r in reports.report_priorities(spark, tables_dir).collect():
        for client in ("wpusa", "sblc", "ibew", "unite"):
            want[(records[(r.report_file, r.record_no)], client, r[f"priority_{client}"] or "none")] += 1
    got = {(r.agency, r.client, r.priority): r.records
           for r in reports.client_priority_summary(spark, tables_dir).collect()}
    assert got == dict(want)


def test_damaged_and_locked_files_are_rejected(spark):
    """Invented archives: one damaged inside its compressed part, one marked as encrypted."""
    import io
    import zipfile

    from agendakit.sources.reports import BODY_PART, report_paragraphs, report_rejects, scan_report_docs

    space = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    body = f'<w:document xmlns:w="{space}"><w:body>' + "".join(
        f"<w:p><w:r><w:t>line {i * i}</w:t></w:r></w:p>" for i in range(60)) + "</w:body></w:document>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(BODY_PART, body)
    good = out.getvalue()
    begin = 30 + len(BODY_PART)
    damaged = good[:begin] + b"\xff" * 40 + good[begin + 40:]
    locked, central = bytearray(good), good.index(b"PK\x01\x02")
    locked[6] |= 1
    locked[central + 8] |= 1
    files = spark.createDataFrame([("a", good), ("b", damaged), ("c", bytes(locked))], "report_file string, content binary")
    scanned = scan_report_docs(files)
    assert {r.report_file: r.reason for r in report_rejects(scanned).collect()} == {"b": "damaged_zip", "c": "locked_zip"}
    assert {r.report_file for r in report_paragraphs(scanned).collect()} == {"a"}


def test_all_in_the_yellow_part_wins(spark):
    headings = ["Oak: A (for all yellow, all blue)", "Oak: B (for WPUSA yellow, all blue)", "Oak: C (for SBLC, IBEW)",
                "Oak: D (yellow for UNITE)", "Oak: E"]
    df = spark.createDataFrame([("r", n, h) for n, h in enumerate(headings)],
                               "report_file string, record_no int, wpusa_heading string")
    got = [tuple(r)[2:] for r in rp.report_priorities(df).orderBy("record_no").collect()]
    assert got == [("yellow",) * 4, ("blue",) * 4, (None, "blue", "blue", None), (None, None, None, "blue"), (None,) * 4]
