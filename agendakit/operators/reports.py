"""Analysts' reports: typed paragraphs folded into meeting-item records.

A report lists agenda items its clients care about.  Each item block starts with a
heading such as ``Board: Adopt the budget (for WPUSA yellow, SBLC blue)`` followed by
labelled paragraphs (item name, agenda number, public entity, date/time/location,
issue summary).  Paragraph typing is a projection; a heading is recognised two
paragraphs before an item-name paragraph; records are a running "latest heading so
far" per report and one grouped aggregation with last-value-wins fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendakit.functions import text as tx

REPORT = ["report_file"]

# Opening labels of report paragraphs and the type each gives, tried in this order
# (case-sensitive prefixes).
PARAGRAPH_LABELS = [
    ("Agenda Item Name:", "name"),
    ("Agenda Item Names:", "name"),
    ("Item Name:", "name"),
    ("Agenda Number:", "number"),
    ("Public entity:", "agency"),
    ("Date/time/location", "date_time"),
    ("Issue summary:", "summary"),
]

# Labels removed from a field's text before it is stored (every occurrence).
NAME_LABEL = r"Agenda Item Name:|Item Name:"
NUMBER_LABEL = r"Agenda Number:"
AGENCY_LABEL = r"Public entity:"
DATE_LABEL = "Date/time/location item will be heard:"

# Meeting dates in free text: an abbreviated month first, then a full month name.
SHORT_DATE = r"\b\w{3}\s\d+,\s\d{4}"
LONG_DATE = r"\w{3,9}\s\d+,\s\d{4}"

# The client list of a heading, e.g. "(for WPUSA yellow, SBLC blue)".
CLIENTS = r"\(for.+\)|\(.*yellow.*\)\s?$|\(.*blue.*\)\s?$"
DEFAULT_CLIENTS = ("wpusa", "sblc", "ibew", "unite")

# The key a report's output is filed under, e.g. 2015Sep8.
REPORT_KEY = r"\d{4}\w{3}\d+"

FIELD_TYPES = ("name", "number", "agency", "date_time")


def paragraph_type(text: F.Column) -> F.Column:
    out = F.lit("text")
    for label, kind in reversed(PARAGRAPH_LABELS):
        out = F.when(text.startswith(label), F.lit(kind)).otherwise(out)
    return out


def type_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Paragraphs with ``line_type``; the paragraph two before a name is a heading.

    Paragraph numbers have no gaps, so a look ahead within the report finds headings
    without reading the files again.  Paragraph 0 is never a heading.
    """
    ahead = Window.partitionBy(*REPORT).orderBy("para_no")
    typed = paragraphs.withColumn("line_type", paragraph_type(F.col("text")))
    is_heading = (F.lead("line_type", 2).over(ahead) == "name") & (F.col("para_no") >= 1)
    return typed.withColumn("line_type", F.when(is_heading, F.lit("heading")).otherwise(F.col("line_type")))


def meeting_date(text: F.Column) -> F.Column:
    """The meeting date that a date/time/location text gives (null when none parses).

    'Sept' and the non-word character after it become 'Sep'; the label and every dot
    are removed; an abbreviated-month date is tried before a full-month one.
    """
    s = F.regexp_replace(text, r"Sept\W", "Sep")
    s = F.replace(s, F.lit(DATE_LABEL), F.lit(""))
    s = F.replace(s, F.lit("."), F.lit(""))
    short = F.regexp_extract(s, SHORT_DATE, 0)
    long_ = F.regexp_extract(s, LONG_DATE, 0)
    return (F.when(short != "", F.try_to_date(short, "MMM d, yyyy"))
            .when(long_ != "", F.try_to_date(long_, "MMMM d, yyyy")))


def report_dates(typed: DataFrame) -> DataFrame:
    """The meeting date of each date/time/location paragraph."""
    return typed.filter(F.col("line_type") == "date_time").select(
        *REPORT, "para_no", meeting_date(F.col("text")).alias("meeting_date"))


def _field_value(kind: str) -> F.Column:
    text = F.col("text")
    label = {"name": NAME_LABEL, "number": NUMBER_LABEL, "agency": AGENCY_LABEL}[kind]
    return tx.strip_unicode(F.regexp_replace(text, label, ""))


def place_paragraphs(typed: DataFrame) -> DataFrame:
    """Each typed paragraph with the para_no of the latest heading at or before it."""
    upto = Window.partitionBy(*REPORT).orderBy("para_no").rowsBetween(Window.unboundedPreceding, 0)
    return typed.withColumn(
        "heading_no", F.max(F.when(F.col("line_type") == "heading", F.col("para_no"))).over(upto))


def report_records(typed: DataFrame) -> DataFrame:
    """One record per heading: text, item name and number, agency and meeting date.

    Fields take the last value given before the next heading; unset text fields are
    '' and an unset date is null.
    """
    day = F.when(F.col("line_type") == "date_time", meeting_date(F.col("text")))
    in_record = place_paragraphs(typed).filter(F.col("heading_no").isNotNull()).withColumn("meeting_date", day)

    def last(kind: str, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("line_type") == kind, F.struct("para_no", value.alias("v"))))["v"]

    fields = in_record.groupBy(*REPORT, "heading_no").agg(
        last("heading", F.col("text")).alias("wpusa_heading"),
        last("agency", _field_value("agency")).alias("agency"),
        last("name", _field_value("name")).alias("item_name"),
        last("number", _field_value("number")).alias("item_number"),
        F.max(F.when(F.col("meeting_date").isNotNull(), F.struct("para_no", "meeting_date")))["meeting_date"].alias("meeting_date"),
    )
    order = Window.partitionBy(*REPORT).orderBy("heading_no")
    return fields.select(
        *REPORT, (F.row_number().over(order) - 1).cast("int").alias("record_no"),
        "wpusa_heading",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("agency", "item_name", "item_number")],
        "meeting_date")


def field_rejects(typed: DataFrame) -> DataFrame:
    """Labelled paragraphs that come before any heading of their report."""
    placed = place_paragraphs(typed)
    return placed.filter(F.col("heading_no").isNull() & F.col("line_type").isin(*FIELD_TYPES)).select(
        *REPORT, "para_no", "line_type", "text", F.lit("field_before_heading").alias("reason"))


def priority_parts(heading: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(found, yellow part, blue part) of a heading's client list."""
    m = F.regexp_extract(heading, CLIENTS, 0)
    found = m != ""
    s = F.lower(tx.strip_unicode(F.regexp_replace(m, r"\(for|\)", "")))
    has_yellow = F.instr(s, "yellow") > 0
    yellow = F.when(has_yellow, F.substring_index(s, "yellow", 1)).otherwise(F.lit(""))
    after = F.element_at(F.split(s, "yellow"), 2)
    blue = F.when(has_yellow, F.replace(after, F.lit("blue"), F.lit(""))) \
        .otherwise(F.replace(s, F.lit("blue"), F.lit("")))
    return found, yellow, blue


def client_priority(heading: F.Column, client: str) -> F.Column:
    """'yellow', 'blue' or null for one client named in a heading.

    A client is yellow when named in the yellow part, else blue when named in the
    blue part.  'all' in the yellow part makes every client yellow; otherwise 'all' in
    the blue part makes every client blue.
    """
    found, yellow, blue = priority_parts(heading)
    named = (F.when(F.instr(yellow, client) > 0, F.lit("yellow"))
             .when(F.instr(blue, client) > 0, F.lit("blue")))
    value = (F.when(F.instr(yellow, "all") > 0, F.lit("yellow"))
             .when(F.instr(blue, "all") > 0, F.lit("blue"))
             .otherwise(named))
    return F.when(found, value)


def report_priorities(records: DataFrame, clients: tuple[str, ...] = DEFAULT_CLIENTS) -> DataFrame:
    return records.select(
        *REPORT, "record_no",
        *[client_priority(F.col("wpusa_heading"), c).alias(f"priority_{c}") for c in clients])


def report_key(report_file: F.Column) -> F.Column:
    """The key a report is filed under: its date-like key, else its name less
    '.docx' and 'AgendaReport_'."""
    found = F.regexp_extract(report_file, REPORT_KEY, 0)
    fallback = F.replace(F.replace(report_file, F.lit(".docx"), F.lit("")), F.lit("AgendaReport_"), F.lit(""))
    return F.when(found != "", found).otherwise(fallback)


def report_keys(report_docs: DataFrame) -> DataFrame:
    return report_docs.select("report_file", report_key(F.col("report_file")).alias("report_key"))


def client_priority_summary(records: DataFrame, priorities: DataFrame,
                            clients: tuple[str, ...] = DEFAULT_CLIENTS) -> DataFrame:
    """Records per (agency named in the record, client, priority); null priority is 'none'.

    Records are unpivoted to (client, priority) pairs with a fixed-size ``inline``
    and counted with a map-side partial aggregation.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("client"),
                               F.coalesce(F.col(f"priority_{c}"), F.lit("none")).alias("priority"))
                      for c in clients])
    return (
        records.select(*REPORT, "record_no", "agency")
        .join(priorities, REPORT + ["record_no"])
        .select("agency", F.inline(pairs))
        .groupBy("agency", "client", "priority").agg(F.count(F.lit(1)).alias("records"))
    )
