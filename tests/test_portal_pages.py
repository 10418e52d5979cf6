"""Portal and listing pages parsed from small invented markup."""

import datetime as dt

from agendakit.operators import portal as po
from agendakit.sources.html import html_nodes

T0 = dt.datetime(2016, 4, 1)

LISTING = ('<a class="meeting x" id="M1"><div>Apr 4, 2016 (Mon)</div><div>Regular Meeting - Room 2</div></a>'
           '<a class="meetings" id="M9"><div>Apr 5, 2016</div></a>'
           '<a class="meeting" id="M2"><div>Sept 31, 2016</div><div> Special &amp; closed </div></a>')
TABLE = ('<div id="agenda"><table><tbody>'
         '<tr valign="top"><th> April 4, 2016 </th><td><a href="files/a.pdf"> Agenda </a></td></tr>'
         '<tr valign="top"><th>Apr 18, 2016</th><td><a href="m.pdf">Minutes</a></td></tr>'
         '<tr><th>May 2, 2016</th><td><a href="b.pdf">Agenda</a></td></tr>'
         '</tbody></table><table><tr valign="top"><th>June 1, 2016</th><td><a href="c.pdf">Agenda</a></td></tr>'
         '</table></div>')
OUTLINE = ('<div class="wrap-category"><div class="category agendaorder" id="C1">'
           '<span class="category-name">A. FINANCE</span></div><div class="wrap-items"></div></div>'
           '<div class="item" id="I1"><div class="icons"><img src="x.png"></div></div>'
           '<div class="item" id="I2"></div>'
           '<div class="wrap-category"><div class="category" id="C2"><span class="category-name">B. EMPTY</span>'
           '</div></div>')
ITEM = ('<div class="rightcol" id="ai-name"><span> </span>2. Adopt the budget</div>'
        '<div class="leftcol">Type</div><div class="rightcol"><span><b>Action</b></span></div>'
        '<div class="leftcol">Recommended Action</div><div class="rightcol"></div>'
        '<div key="publicbody"><p>Costs &amp; income.<br></p>\n\n<p>&nbsp;</p></div>')
ITEM2 = ('<div id="ai-name">3. Hear reports</div>'
         '<div><div>Recommended Action</div><div class="rightcol"><p>Approve</p><p>now</p></div></div>')


def pages(spark, rows):
    return spark.createDataFrame(
        [(i, "oak", key, kind, T0, html) for i, (key, kind, html) in enumerate(rows)],
        "fetch_id long, agency string, page_key string, kind string, fetched_at timestamp_ntz, html string")


def test_node_table_is_preorder_with_intervals(spark):
    nodes = html_nodes(pages(spark, [("oak/x", "item", "<div><br><p>a &amp; b</p></div>tail")])).collect()
    tags = [(n.node_no, n.tag, n.text, n.parent_no, n.last_no) for n in nodes]
    assert tags[1] == (1, "div", None, 0, 4) and tags[2] == (2, "br", None, 1, 2)
    assert tags[4] == (4, None, "a & b", 3, 4) and tags[5] == (5, None, "tail", 0, 5)


def test_portal_meeting_list(spark):
    got = {r.boarddocs_id: r for r in po.portal_meeting_list(pages(spark, [("oak/meetings", "meeting_list",
                                                                              LISTING)])).collect()}
    assert set(got) == {"M1", "M2"}
    assert got["M1"].meeting_date == dt.date(2016, 4, 4) and got["M1"].meeting_title_raw == "Regular Meeting - Room 2"
    assert got["M2"].meeting_date is None and got["M2"].meeting_title_raw == " Special & closed "


def test_table_meeting_list(spark):
    got = po.table_meeting_list(pages(spark, [("oak/agendas", "agenda_table", TABLE)])).collect()
    assert [(r.agenda_id, r.url) for r in got] == [("oak_04-04-2016", "files/a.pdf")]


def test_outline_and_item_details(spark):
    df = pages(spark, [("oak/P1", "outline", OUTLINE), ("oak/P1/I1", "item", ITEM)])
    outline = sorted((r.section_pos, r.section_name_raw, r.item_pos, r.item_id)
                     for r in po.portal_outline(df).collect())
    assert outline == [(0, "A. FINANCE", 0, "I1"), (0, "A. FINANCE", 1, "I2"), (1, "B. EMPTY", None, None)]
    d = po.portal_item_details(df).collect()[0]
    assert d.item_id == "I1" and d.item_text_raw == " 2. Adopt the budget"
    assert d.item_details == "Costs & income.\n\u00a0"
    assert d.item_type == "Action" and d.item_recommendation is None
    other = po.portal_item_details(pages(spark, [("oak/P1/I2", "item", ITEM2)])).collect()[0]
    assert other.item_type == "" and other.item_recommendation is None and other.item_details is None
    flat = {r.item_pos: r for r in po.portal_agenda_items(po.portal_outline(df), po.portal_item_details(df)).collect()
            if r.item_pos is not None}
    assert (flat[0].section_number, flat[0].section_name) == ("A.", "FINANCE")
    assert (flat[0].item_number, flat[0].item_text) == ("2.", "Adopt the budget")
    assert flat[1].item_text is None


def test_node_table_tolerates_broken_markup(spark):
    html = "<div><p>a<br>b</div>c</p><script>x = '</p>';</script><span>d"
    nodes = html_nodes(pages(spark, [("oak/y", "item", html)])).orderBy("node_no").collect()
    by_no = {n.node_no: n for n in nodes}
    div = next(n for n in nodes if n.tag == "div")
    p = next(n for n in nodes if n.tag == "p")
    assert p.parent_no == div.node_no and p.last_no <= div.last_no
    c = next(n for n in nodes if n.text == "c")
    assert by_no[c.parent_no].tag == "#document"
    script_text = next(n for n in nodes if n.tag is None and "x =" in n.text)
    assert by_no[script_text.parent_no].tag == "script" and "</p>" in script_text.text
    d = next(n for n in nodes if n.text == "d")
    assert by_no[d.parent_no].tag == "span" and by_no[d.parent_no].parent_no == 0 and d.depth == 2
