"""HTML feeds as :class:`FeedSpec` expressions over the page fields (``_h``)
read once per page by :func:`waitline.feeds.html_cells.with_fields`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.feeds.core import FeedSpec, body_shape, first_reason, item
from waitline.functions.names import squish
from waitline.functions.text import first_int, num, to_minutes_int, wait_text_minutes

MSP_NAME = "div.security-wait-time__checkpoint-name"
MSP_MESSAGE = "div.security-wait-time__message"
MSP_TIME = "div.security-wait-time__time"
LAX_ROWS = "table.wait-time-table tbody"
SFO_ROWS = "table.flysfo-checkpoints-table tbody"
PHL_CARD = "a.term"

# What each airport's page is read for.
_TABLES = {"rows": ["table"]}
PAGE_SPECS = {
    "ATL": {"lists": ["h1", "h2", "h3", "button span"]},
    "EWR": _TABLES, "JFK": _TABLES, "LGA": _TABLES,
    "LAX": {"rows": [LAX_ROWS]},
    "SFO": {"rows": [SFO_ROWS]},
    "MSP": {"lists": [MSP_NAME, MSP_MESSAGE, MSP_TIME]},
    "PHL": {"groups": {PHL_CARD: ["h2", "#aw1Gen"]}},
}


def _list(sel: str) -> Column:
    return F.coalesce(F.col("_h.lists")[sel], F.array().cast("array<string>"))


def _rows(sel: str) -> Column:
    return F.coalesce(F.col("_h.rows")[sel],
                      F.array().cast("array<struct<header:boolean,table:int,cells:array<string>>>"))


def _no_elements() -> Column:
    return F.coalesce(F.col("_h.elements"), F.lit(0)) == 0


def _size(c: Column) -> Column:
    return F.coalesce(F.size(c), F.lit(0))


# --- ATL --------------------------------------------------------------------

def _atl_items():
    h1, h2, h3, vals = _list("h1"), _list("h2"), _list("h3"), _list("button span")
    n = F.size(h2)
    t1, t2 = F.get(h1, F.size(h1) - 2), F.get(h1, F.size(h1) - 1)

    def at(i):
        terminal = F.when(i == n - 1, t2).otherwise(t1)
        note = F.get(h3, F.size(h3) - n + i)
        pre = F.coalesce(F.upper(note).contains("PRECHECK ONLY"), F.lit(False))
        v = first_int(F.get(vals, i))
        return item(squish(F.concat_ws(" ", terminal, F.get(h2, i))),
                    wait_time=F.when(~pre, v), pre_check=F.when(pre, v))
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), at))


ATL = FeedSpec(
    "atl", ("ATL",), "html", lambda: {},
    lambda: first_reason((_no_elements(), "not_html"), (_size(_list("h2")) == 0, "no_checkpoints"),
                         (_size(_list("h1")) < 2, "no_terminals"),
                         (F.size(_list("button span")) != F.size(_list("h2")), "count_mismatch")),
    _atl_items)


# --- EWR, JFK, LGA ----------------------------------------------------------

def _stacked_rows():
    rows = _rows("table")
    data = F.filter(rows, lambda r: ~r["header"])
    return F.when(F.size(data) > 1, F.slice(data, 1, F.size(data) - 1))


def _ewr_items():
    rows = _rows("table")
    headers = F.filter(rows, lambda r: r["header"])

    def to_item(r):
        own = F.filter(headers, lambda hr: hr["table"] == r["table"])
        hdr = F.coalesce(F.get(own, 0), F.get(headers, 0))["cells"]

        def cell(name):
            pos = F.array_position(hdr, name)
            return F.when(pos > 0, F.get(r["cells"], pos.cast("int") - 1))
        terminal, gates = cell("Terminal"), cell("Gates")
        name = F.when((F.col("airport") == "EWR") & gates.isNotNull() & (gates != "All Gates"),
                      F.concat_ws(" ", terminal, gates)).otherwise(terminal)
        return item(squish(name), wait_time=wait_text_minutes(cell("General")),
                    pre_check=wait_text_minutes(cell("TSA Pre✓")))
    return F.transform(_stacked_rows(), to_item)


EWR_JFK_LGA = FeedSpec(
    "ewr_jfk_lga", ("EWR", "JFK", "LGA"), "html", lambda: {},
    lambda: first_reason((_no_elements(), "not_html"), (_size(_stacked_rows()) == 0, "no_rows")),
    _ewr_items)


# --- LAX --------------------------------------------------------------------

LAX_TYPES = {"General Boarding": "wait_time", "TSA PreCheck": "pre_check"}


def _lax_rows():
    return F.filter(_rows(LAX_ROWS), lambda r: ~r["header"])


def _lax_item(r):
    kind = F.get(r["cells"], 1)
    v = wait_text_minutes(F.get(r["cells"], 2))
    return item(squish(F.get(r["cells"], 0)),
                **{lane: F.when(kind == t, v) for t, lane in LAX_TYPES.items()})


LAX = FeedSpec(
    "lax", ("LAX",), "html", lambda: {},
    lambda: first_reason(
        (_no_elements(), "not_html"), (_size(_lax_rows()) == 0, "no_rows"),
        (F.exists(_lax_rows(), lambda r: ~F.coalesce(F.get(r["cells"], 1).isin(*LAX_TYPES.keys()),
                                                      F.lit(False))), "unknown_boarding_type")),
    lambda: F.transform(_lax_rows(), _lax_item))


# --- SFO --------------------------------------------------------------------

def _sfo_rows():
    return F.filter(_rows(SFO_ROWS), lambda r: ~r["header"])


SFO = FeedSpec(
    "sfo", ("SFO",), "html", lambda: {},
    lambda: first_reason(
        (_no_elements(), "not_html"), (_size(_sfo_rows()) == 0, "no_rows"),
        (F.exists(_sfo_rows(), lambda r: F.coalesce(F.length(F.trim(F.get(r["cells"], 0))), F.lit(0))
                  == 0), "empty_checkpoint")),
    lambda: F.transform(_sfo_rows(), lambda r: item(
        squish(F.get(r["cells"], 0)), wait_time=first_int(F.get(r["cells"], 1)),
        pre_check=first_int(F.get(r["cells"], 2)))))


# --- MSP --------------------------------------------------------------------

def _msp_items():
    names, msgs, times = _list(MSP_NAME), _list(MSP_MESSAGE), _list(MSP_TIME)

    def at(i):
        name, msg = F.get(names, i), F.get(msgs, i)
        v = first_int(F.get(times, i))
        everyone = F.coalesce(F.lower(F.trim(msg)) == "all passengers", F.lit(False))
        pre_only = F.coalesce(F.trim(msg) == "PreCheck OPEN Only", F.lit(False))
        return item(name, wait_time=F.when(everyone, v),
                    pre_check=F.when((everyone & (name != "T2 Checkpoint 1")) | pre_only, v))
    n = F.size(names)
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), at))


MSP = FeedSpec(
    "msp", ("MSP",), "html", lambda: {},
    lambda: first_reason(
        (_no_elements(), "not_html"), (_size(_list(MSP_NAME)) == 0, "empty_lists"),
        ((F.size(_list(MSP_NAME)) != F.size(_list(MSP_MESSAGE)))
         | (F.size(_list(MSP_NAME)) != F.size(_list(MSP_TIME))), "unequal_lists")),
    _msp_items)


# --- PHL (metrics JSON plus one HTML card) -------------------------------------

PHL_METRICS_DDL = "content struct<rows: array<array<string>>>"
PHL_CARD_NAME = "Terminal A-West 1"


def _phl_metric_rows():
    return F.col("_j_phl.content.rows")


def _phl_zone(r):
    return num(F.get(r, 0)).try_cast("int")


def _phl_reason():
    metrics = F.col("request_key") == "metrics"
    page = F.col("request_key") == "page"
    rows = _phl_metric_rows()
    present = F.transform(rows, _phl_zone)
    missing = F.size(F.array_except(F.coalesce(F.col("_zones"), F.array().cast("array<int>")),
                                    F.coalesce(present, F.array().cast("array<int>")))) > 0
    metric_reason = F.coalesce(body_shape(F.col("body"), "object"), first_reason(
        (rows.isNull(), "no_rows"), (missing, "missing_zone")))
    page_reason = F.coalesce(body_shape(F.col("body"), "html"),
                             first_reason((_no_elements(), "not_html")))
    return (F.when(metrics, metric_reason).when(page, page_reason)
            .otherwise(F.lit("unknown_request_key")))


def _phl_items():
    known = F.filter(_phl_metric_rows(), lambda r: F.coalesce(
        F.array_contains(F.col("_zones"), _phl_zone(r)), F.lit(False)))

    def metric_item(r):
        z = F.col("_zone_map")[_phl_zone(r)]
        v = to_minutes_int(num(F.get(r, 1)))
        return item(z["checkpoint"], wait_time=F.when(z["lane"] == "standard", v),
                    pre_check=F.when(z["lane"] == "pre_check", v))
    cards = F.coalesce(F.col("_h.groups")[PHL_CARD], F.array().cast("array<array<string>>"))
    card = F.get(F.filter(cards, lambda c: F.coalesce(F.get(c, 0).contains("A-West 1"),
                                                       F.lit(False))), 0)
    page_item = item(F.lit(PHL_CARD_NAME), pre_check=first_int(F.get(card, 1)))
    return (F.when(F.col("request_key") == "metrics", F.transform(known, metric_item))
            .otherwise(F.array(page_item)))


# ``_zones`` and ``_zone_map`` come from the zone lookup, joined (broadcast)
# on airport before the projection.
PHL = FeedSpec("phl", ("PHL",), None,
               lambda: {"_j_phl": F.when(F.col("request_key") == "metrics",
                                         F.from_json("body", PHL_METRICS_DDL))},
               _phl_reason, _phl_items)

HTML_FEEDS = [ATL, EWR_JFK_LGA, LAX, SFO, MSP]
