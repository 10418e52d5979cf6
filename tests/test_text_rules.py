"""Numbering, flags and term rules on invented lines."""

from pyspark.sql import functions as F

from agendakit.functions import text as tx
from agendakit.operators import features as fe


def one_col(spark, values, name="text"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_section_numbers_follow_the_documented_examples(spark):
    df = one_col(spark, ["1.    OPENING", "IV. Reports", "4.DISCUSSION", "INFORMATION", ".5 PUBLIC"])
    number = tx.section_number(F.col("text"))
    got = df.select(number.alias("n"), tx.section_name(F.col("text"), number).alias("s")).collect()
    assert [tuple(r) for r in got] == [("1.", "OPENING"), ("IV", "Reports"), ("", "4.DISCUSSION"),
                                       ("I", "NFORMATION"), ("", ".5 PUBLIC")]


def test_item_numbers_follow_the_documented_examples(spark):
    df = one_col(spark, ["**4.1 Budget", "(a) Roads", "4.a Parks", "2014 Calendar", "Untitled",
                         "(Continued) Discussion", "  *1. Roads", "* * 2) Fees", None])
    number = tx.item_number(F.col("text"))
    got = df.select(number.alias("n"), tx.item_text(F.col("text"), number).alias("t")).collect()
    assert [tuple(r) for r in got] == [("4.1", "Budget"), ("(a)", "Roads"), ("4.a", "Parks"),
                                       ("2014", "Calendar"), ("", "Untitled"),
                                       ("", "(Continued) Discussion"), ("1.", "Roads"), ("2)", "Fees"),
                                       ("", None)]


def test_portal_split_removes_every_copy_of_the_number(spark):
    df = one_col(spark, ["1. Adopt policy 4001.", " *2) Hear reports ", "CLOSED SESSION"])
    number, text = tx.portal_split(F.col("text"), is_section=False)
    got = [tuple(r) for r in df.select(number, text).collect()]
    assert got == [("1.", "Adopt policy 400"), ("2)", "* Hear reports"), ("", "CLOSED SESSION")]


def test_flags_take_both_values(spark):
    lines = spark.createDataFrame(
        [("a", "d_01-01-2016", 0, 0, "  PUBLIC HEARING ", "X+Arial-BoldMT", 12.0, 72.0),
         ("a", "d_01-01-2016", 0, 1, "12. Consent items", "X+Arial-ItalicMT", 12.0, 90.0),
         ("a", "d_01-01-2016", 0, 2, "4.1 Minutes of May", "ArialMT", 12.0, 108.0),
         ("a", "d_01-01-2016", 0, 3, "IV. Reports at 7 p.m.", "ArialMT", 12.0, 108.0),
         ("a", "d_01-01-2016", 0, 4, "(b) Roads", "ArialMT", 12.0, 126.0),
         ("a", "d_01-01-2016", 0, 5, "", "ArialMT", 12.0, 140.0)],
        "agency string, agenda_id string, page_no int, line_no int, text string, font_name string, "
        "font_size double, left_inset double")
    rows = {r.line_no: r for r in fe.line_features(lines).collect()}
    assert rows[0].uppercase == 1 and rows[0].font_bold == 1 and rows[0].font_clean == "Arial-Bold"
    assert rows[1].starts_with_number == 1 and rows[1].font_italic == 1 and rows[1].uppercase == 0
    assert rows[2].starts_with_subnumber == 1 and rows[2].starts_with_number == 0
    assert rows[3].starts_with_roman_numeral == 1 and rows[3].includes_time == 1
    assert rows[4].starts_with_enum_letter == 1
    assert rows[5].uppercase == 0 and rows[5].font_clean == "Arial"
    assert [rows[i].bucket for i in range(6)] == [0, 1, 2, 2, 3, 4]


def test_indent_buckets_cap_at_five(spark):
    insets = [10, 10, 20, 30, 40, 50, 60, 70]
    lines = spark.createDataFrame([("a", "d", i, float(x)) for i, x in enumerate(insets)],
                                  "agency string, agenda_id string, line_no int, left_inset double")
    got = [r.bucket for r in fe.indent_buckets(lines).orderBy("line_no").collect()]
    assert got == [0, 0, 1, 2, 3, 4, 5, 5]


def test_line_terms_fold_accents_and_drop_stop_words(spark):
    df = one_col(spark, ["The Café budget, naïve café budget", None])
    got = df.select(tx.line_terms(F.col("text")).alias("t")).collect()
    assert set(got[0].t) == {"cafe", "budget", "naive", "cafe budget", "budget naive", "naive cafe",
                             "cafe budget naive", "budget naive cafe", "naive cafe budget",
                             "cafe budget naive cafe", "budget naive cafe budget"}


def test_strict_rules_reject_loose_matches(spark):
    df = one_col(spark, [". Welcome", "A New Program", "Program name", "7 p.m. start", "IV. Reports"])
    s = F.col("text")
    loose = [tuple(r) for r in df.select(tx.flag(s, tx.ROMAN), tx.flag(s, tx.LETTER), tx.flag(s, tx.TIME)).collect()]
    strict = [tuple(r) for r in df.select(tx.flag(s, tx.STRICT_ROMAN), tx.flag(s, tx.STRICT_LETTER),
                                          tx.flag(s, tx.STRICT_TIME)).collect()]
    assert loose == [(1, 0, 0), (0, 1, 1), (0, 0, 1), (0, 0, 1), (1, 0, 0)]
    assert strict == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1), (1, 0, 0)]
    num, text = tx.portal_split(F.lit("1. Adopt policy 4001."), is_section=False, strict=True)
    assert tuple(spark.range(1).select(num, text).first()) == ("1.", "Adopt policy 4001.")
    assert spark.range(1).select(tx.section_number(F.lit("INFORMATION"), strict=True)).first()[0] == ""


def test_label_indicators_collapse_to_the_last_class_set(spark):
    from agendakit.operators import labels as lb
    rows = [(1, 0, 0, 0, 0), (0, 1, 0, 1, 0), (0, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in lb.CLASSES))
    assert [r[0] for r in df.select(lb.collapse_labels(df)).collect()] == ["meeting_heading", "item_text", None]


def test_terms_find_the_words_of_a_line_once(spark):
    plan = spark.createDataFrame([("a b",)], "text string").select(tx.line_terms(F.col("text")).alias("terms"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1
