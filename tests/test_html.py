"""Lenient HTML reading and cell extraction.  The pages are made up for the
test, with unclosed cells, stray end tags and entities."""

from __future__ import annotations

import datetime as dt

import pytest

from waitline import schemas
from waitline.feeds import html_cells
from waitline.feeds.html_cells import cells, extract_html_cells

PAGE = ("<html><body><h2>Terminal&nbsp;1</h2>"
        "<table><tr><th>Checkpoint<th>Wait</tr>"
        "<tr><td> Main   Hall </td><td>5&ndash;10 min</td></tr></div>"
        "<tr><td>North<td>No Wait</table>"
        "<span class='wait big' id='t2'>12 min</span><span class=wait>closed")


def test_cells_are_addressable_and_lenient():
    got = {(c["field"], c["row_pos"], c["cell_pos"]): c["text"] for c in cells(PAGE)}
    assert got[("table", 0, 0)] == "Checkpoint"
    assert got[("table", 1, 0)] == "Main Hall"
    assert got[("table", 1, 1)] == "5–10 min"
    assert got[("table", 2, 1)] == "No Wait"
    assert got[("h2", 0, 0)] == "Terminal 1"
    assert got[(".wait", 0, 0)] == "12 min"
    assert got[(".wait", 1, 0)] == "closed"
    assert got[(".big", 0, 0)] == "12 min"
    assert got[("#t2", 0, 0)] == "12 min"
    assert got[("span", 1, 0)] == "closed"


def test_cells_without_a_row_open_one():
    got = cells("<table><td>a<td>b<tr><td>c</table><table><tbody><th>d</table><td>outside")
    assert [(c["row_pos"], c["cell_pos"], c["text"]) for c in got if c["field"] == "table"] == [
        (0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (2, 0, "d")]


def test_empty_and_broken_bodies_give_no_cells():
    assert cells("") == []
    assert cells(None) == []
    assert cells("not html at all") == []


def test_extract_html_cells_counts_repeated_payloads_once(spark):
    t = dt.datetime(2025, 3, 1, 10, 0)
    rows = [(1, "LAX", "", t, PAGE), (1, "LAX", "", t, PAGE), (2, "SFO", "", t, " <p>x"),
            (3, "DTW", "", t, '[{"Name": "North"}]')]
    df = spark.createDataFrame(rows, schemas.PAYLOADS)
    out = extract_html_cells(df)
    assert out.where("payload_id = 3").count() == 0
    assert out.where("payload_id = 1 AND field = 'table'").count() == 6
    assert out.groupBy("payload_id", "field", "row_pos", "cell_pos").count().where("count > 1") \
        .count() == 0


@pytest.mark.parametrize("page", [
    PAGE, "<!doctype html><p>a &lt; b<p class='x  y' id=\"q\">c &amp d<br/>e",
    "<table><td>< 5 min<td>&nbsp;7</table>tail &am", "<script src='a'>if (a < b) x = '<td>&amp;';</script ><h1>T</h1>",
    "<!-- none --><DIV CLASS=a>one<span/>two</Div></p>three", "<<b>x</b>"])
def test_plain_pages_skip_the_slow_reader_and_read_the_same(page):
    def told(tree):
        tree._pop_to(0)
        return [(e.tag, e.classes, e.id, e.parent and e.parent.index, e.text) for e in tree.elements]
    assert told(html_cells._read_plain(page)) == told(html_cells._read_any(page))


@pytest.mark.parametrize("page", ["<p title='a>b'>x", "<p <b>x", "<script>a", "<p>cut <a hr"])
def test_other_pages_go_to_the_slow_reader(page):
    assert html_cells._read_plain(page) is None


@pytest.mark.parametrize("page", [
    PAGE, "<nav><a href=\"/a\">A &amp; B</a><a>C</a></nav><h2>T <b>1</b></h2>", "</a><b>x</b>", "tail &am<i>p;</i><h2>&am<i>p;</i></h2>",
    "<table><tr><td><b>5</b> min</td></tr><tr><td>< <i>3</i></table>", "<a class=\"x term\">t<h2>n</h2><b id=\"w\">7</b></a><b>8</b>",
    "<script>x = '<b>1</b>'</script><p title=<b>q</b>>r", "<h2><a/>one</h2><h2>two<!-- <b>c</b> --></h2>"])
def test_small_elements_that_nobody_asks_for_change_no_field(page, monkeypatch):
    spec = {"lists": ["h2", "td"], "rows": ["table"], "groups": {"a.term": ["h2", "#w"]}}
    quick = html_cells.extract(page, spec)
    monkeypatch.setattr(html_cells, "_read_plain", lambda body, selectors=None: None)
    slow = html_cells.extract(page, spec)
    assert (quick.pop("elements") > 0) == (slow.pop("elements") > 0)
    assert quick == slow


def test_links_of_a_page_are_not_built_as_elements():
    page = "<div>" + "<a href=\"/p\">Page</a>" * 50 + "<h2>North</h2></div>"
    assert [e.tag for e in html_cells.read_elements(page, ("h2",))] == ["div", "h2"]
