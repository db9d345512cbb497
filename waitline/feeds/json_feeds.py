"""JSON feeds as :class:`FeedSpec` expressions.

Bodies are parsed with declared schemas in which every scalar is a string,
so numbers, quoted numbers and flags are all read, and converted explicitly
(see :mod:`waitline.functions.text`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.feeds.core import FeedSpec, first_reason, item
from waitline.functions.names import squish
from waitline.functions.text import (after_last_dash, first_int, is_one, is_true, largest_int,
                                     num, seconds_to_minutes, to_minutes_int)


def _none(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)) == 0


def _last_word(c: Column) -> Column:
    return F.regexp_extract(F.trim(c), r"(\S+)$", 1)


def _without_last_word(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.trim(c), r"\S+$", ""))


# --- CLT -----------------------------------------------------------------

CLT_DDL = ("data struct<wait_times: array<struct<name: string, isDisplayable: string, "
           "isOpen: string, waitSeconds: string, attributes: struct<general: string, "
           "preCheck: string>>>>")


def _clt_shown():
    return F.filter(F.col("_j_clt.data.wait_times"), lambda x: is_true(x["isDisplayable"]))


def _clt_item(x):
    v = F.when(is_true(x["isOpen"]), seconds_to_minutes(x["waitSeconds"]))
    pre = is_true(x["attributes"]["preCheck"])
    return item(x["name"], wait_time=F.when(~pre, v), pre_check=F.when(pre, v))


CLT = FeedSpec(
    "clt", ("CLT",), "object",
    lambda: {"_j_clt": F.from_json("body", CLT_DDL)},
    lambda: first_reason(
        (_none(_clt_shown()), "no_displayable_items"),
        (F.exists(_clt_shown(), lambda x: ~is_true(x["attributes"]["preCheck"])
                  & ~is_true(x["attributes"]["general"])), "unknown_lane")),
    lambda: F.transform(_clt_shown(), _clt_item))


# --- IAH and MCO ------------------------------------------------------------

WAIT_TIMES_DDL = ("data struct<wait_times: array<struct<name: string, isOpen: string, "
                  "isDisplayable: string, waitSeconds: string, maxWaitSeconds: string, "
                  "attributes: struct<minGate: string, maxGate: string>>>>")


def _named_lane_feed(name, airport, lanes: dict[str, str], checkpoint) -> FeedSpec:
    col = f"_j_{name}"

    def kept():
        return F.filter(F.col(f"{col}.data.wait_times"),
                        lambda x: _last_word(x["name"]).isin(*lanes.keys()))

    def to_item(x):
        ok = is_true(x["isOpen"]) & is_true(x["isDisplayable"])
        v = F.when(ok, to_minutes_int(F.greatest(num(x["waitSeconds"]),
                                                 num(x["maxWaitSeconds"])) / 60.0))
        word = _last_word(x["name"])
        return item(checkpoint(x), **{lane: F.when(word == w, v) for w, lane in lanes.items()})
    return FeedSpec(name, (airport,), "object",
                    lambda: {col: F.from_json("body", WAIT_TIMES_DDL)},
                    lambda: first_reason((_none(kept()), "no_items")),
                    lambda: F.transform(kept(), to_item))


IAH = _named_lane_feed(
    "iah", "IAH", {"Standard": "wait_time", "PreCheck": "pre_check", "Premier": "priority"},
    lambda x: _without_last_word(x["name"]))

MCO = _named_lane_feed(
    "mco", "MCO", {"Standard": "wait_time", "PreCheck": "pre_check"},
    lambda x: F.concat(F.lit("Gates "), x["attributes"]["minGate"], F.lit(" - "),
                       x["attributes"]["maxGate"]))


# --- MIA and PHX ------------------------------------------------------------

CURRENT_DDL = ("success string, current array<struct<queueName: string, status: string, "
               "projectedWaitTime: string, projectedMaxWaitMinutes: string>>")
MIA_LANES = {"General": "wait_time", "Priority": "priority", "TSA-Pre": "pre_check",
             "Clear": "clear"}


def _mia_lane(x):
    return F.get(F.split(x["queueName"], " ", 2), F.lit(1))


def _mia_kept():
    return F.filter(F.col("_j_mia.current"), lambda x: _mia_lane(x).isin(*MIA_LANES.keys()))


def _mia_item(x):
    v = F.when(x["status"] == "Open", to_minutes_int(
        F.greatest(num(x["projectedWaitTime"]) / 60.0, num(x["projectedMaxWaitMinutes"]))))
    kw = {lane: F.when(_mia_lane(x) == w, v) for w, lane in MIA_LANES.items()}
    return item(F.split(x["queueName"], " ", 2).getItem(0), **kw)


MIA = FeedSpec("mia", ("MIA",), "object",
               lambda: {"_j_mia": F.from_json("body", CURRENT_DDL)},
               lambda: first_reason((_none(_mia_kept()), "no_items")),
               lambda: F.transform(_mia_kept(), _mia_item))


def _phx_item(x):
    v = seconds_to_minutes(x["projectedWaitTime"])
    return item(F.regexp_replace(x["queueName"], " General$", ""), wait_time=v, pre_check=v)


PHX = FeedSpec("phx", ("PHX",), "object",
               lambda: {"_j_phx": F.from_json("body", CURRENT_DDL)},
               lambda: first_reason((_none(F.col("_j_phx.current")), "no_current")),
               lambda: F.transform(F.col("_j_phx.current"), _phx_item))


# --- BOS and LAS ------------------------------------------------------------

PATH_DDL = "struct<open: string, waitTime: struct<value: string>>"
JOURNEY_DDL = (f"array<struct<result: struct<data: struct<paths: struct<standard: {PATH_DDL}, "
               f"precheck: {PATH_DDL}>>>>>")


def _paths():
    return F.get(F.col("_j_bos_las"), F.lit(0))["result"]["data"]["paths"]


def _open_value(p):
    return F.when(is_true(p["open"]), to_minutes_int(num(p["waitTime"]["value"])))


# ``_journey`` is the checkpoint of (airport, request_key) in the journey
# lookup, attached by a broadcast join before the projection.
BOS_LAS = FeedSpec(
    "bos_las", ("BOS", "LAS"), "array",
    lambda: {"_j_bos_las": F.from_json("body", JOURNEY_DDL)},
    lambda: first_reason((F.col("_journey").isNull(), "unknown_journey"),
                         (_none(F.col("_j_bos_las")), "no_result"),
                         (_paths().isNull(), "no_paths")),
    lambda: F.array(item(F.col("_journey"), wait_time=_open_value(_paths()["standard"]),
                         pre_check=_open_value(_paths()["precheck"]))))


# --- DCA --------------------------------------------------------------------

DCA_DDL = ("response struct<res: map<string, struct<location: string, gates: string, "
           "waittime: string, isDisabled: string, pre_disabled: string, pre: string>>>")


def _dca_item(x):
    std = F.when(~is_one(x["isDisabled"]), largest_int(x["waittime"]))
    pre = F.when(x["pre"].isNotNull() & ~is_one(x["pre_disabled"]), largest_int(x["pre"]))
    return item(F.concat_ws(" ", x["location"], x["gates"]), wait_time=std, pre_check=pre)


DCA = FeedSpec("dca", ("DCA",), "object",
               lambda: {"_j_dca": F.from_json("body", DCA_DDL)},
               lambda: first_reason((_none(F.map_values(F.col("_j_dca.response.res"))), "empty_res")),
               lambda: F.transform(F.map_values(F.col("_j_dca.response.res")), _dca_item))


# --- DEN --------------------------------------------------------------------

DEN_DDL = ("array<struct<title: string, lanes: array<struct<title: string, hide_lane: string, "
           "closed: string, wait_time: string>>>>")
DEN_LANES = {"Standard": "wait_time", "PreCheck": "pre_check", "CLEAR with PreCheck": "clear"}


def _titled(title):
    return lambda ln: ln["title"] == title


def _den_item(cp):
    visible = F.filter(cp["lanes"], lambda ln: ~is_true(ln["hide_lane"]))
    kw = {}
    for title, lane in DEN_LANES.items():
        vals = F.transform(F.filter(visible, _titled(title)),
                           lambda ln: F.when(~is_true(ln["closed"]), after_last_dash(ln["wait_time"])))
        kw[lane] = F.array_max(vals)
    return item(cp["title"], **kw)


DEN = FeedSpec("den", ("DEN",), "array",
               lambda: {"_j_den": F.filter(F.from_json("body", DEN_DDL), lambda cp: cp.isNotNull())},
               lambda: first_reason((_none(F.col("_j_den")), "empty_array")),
               lambda: F.transform(F.col("_j_den"), _den_item))


# --- DFW --------------------------------------------------------------------

DFW_POINT = ("struct<category: string, name: string, time: string, isClosed: string, "
             "isTemporarilyClosed: string, queue: struct<queueSubtype: string>>")
DFW_LANES = {"general": "wait_time", "tsapre": "pre_check", "priority": "priority"}


def _dfw_columns():
    raw = F.ltrim(F.from_json("body", "data string")["data"])
    points = (F.when(raw.startswith("["), F.from_json(raw, f"array<{DFW_POINT}>"))
              .when(raw.startswith("{"), F.map_values(F.from_json(raw, f"map<string, {DFW_POINT}>"))))
    return {"_j_dfw": F.filter(points, lambda p: p["category"] == "security.checkpoint")}


def _dfw_item(p):
    closed = is_true(p["isClosed"]) | is_true(p["isTemporarilyClosed"])
    v = F.when(~closed, to_minutes_int(num(p["time"])))
    sub = p["queue"]["queueSubtype"]
    return item(F.split(F.trim(p["name"]), " ").getItem(0),
                **{lane: F.when(sub == s, v) for s, lane in DFW_LANES.items()})


DFW = FeedSpec(
    "dfw", ("DFW",), "object", _dfw_columns,
    lambda: first_reason(
        (_none(F.col("_j_dfw")), "no_checkpoints"),
        (F.exists(F.col("_j_dfw"), lambda p: ~F.coalesce(
            p["queue"]["queueSubtype"].isin(*DFW_LANES.keys()), F.lit(False))), "unknown_subtype")),
    lambda: F.transform(F.col("_j_dfw"), _dfw_item))


# --- DTW --------------------------------------------------------------------

def _dtw_item(x):
    v = to_minutes_int(num(x["WaitTime"]))
    return item(x["Name"], wait_time=v, pre_check=v)


DTW = FeedSpec("dtw", ("DTW",), "array",
               lambda: {"_j_dtw": F.from_json("body", "array<struct<Name: string, WaitTime: string>>")},
               lambda: first_reason((_none(F.col("_j_dtw")), "empty_array")),
               lambda: F.transform(F.col("_j_dtw"), _dtw_item))


# --- PDX --------------------------------------------------------------------

PDX_DDL = ("NorthCheckpointClosed string, SouthCheckpointClosed string, "
           "WaitTimes array<struct<CounterName: string, DisplayText: string>>")
PDX_COUNTER = r"^(North|South)(General|PreCheck)$"


def _pdx_kept():
    return F.filter(F.col("_j_pdx.WaitTimes"),
                    lambda c: F.coalesce(c["CounterName"], F.lit("")).rlike(PDX_COUNTER))


def _pdx_item(c):
    side = F.regexp_extract(c["CounterName"], PDX_COUNTER, 1)
    lane = F.regexp_extract(c["CounterName"], PDX_COUNTER, 2)
    closed = F.when(side == "North", is_true(F.col("_j_pdx.NorthCheckpointClosed"))).otherwise(
        is_true(F.col("_j_pdx.SouthCheckpointClosed")))
    v = F.when(~closed, first_int(c["DisplayText"]))
    return item(F.when(side == "North", "Gates DE").otherwise("Gates BC"),
                wait_time=F.when(lane == "General", v), pre_check=F.when(lane == "PreCheck", v))


PDX = FeedSpec("pdx", ("PDX",), "object",
               lambda: {"_j_pdx": F.from_json("body", PDX_DDL)},
               lambda: first_reason((_none(_pdx_kept()), "no_counters")),
               lambda: F.transform(_pdx_kept(), _pdx_item))


# --- SEA --------------------------------------------------------------------

SEA_DDL = ("array<struct<Name: string, IsOpen: string, IsDataAvailable: string, "
           "WaitTimeMinutes: string, Options: array<struct<Name: string, Availability: string>>>>")


def _sea_item(x):
    v = F.when(is_true(x["IsOpen"]) & is_true(x["IsDataAvailable"]),
               to_minutes_int(num(x["WaitTimeMinutes"])))

    def only_available(name):
        named = F.filter(x["Options"], lambda o: o["Name"] == name)
        return F.when((F.size(named) == 1) & (F.get(named, 0)["Availability"] == "Available"), v)
    return item(squish(x["Name"]), wait_time=only_available("General"),
                pre_check=only_available("Pre"), clear=only_available("Clear"))


SEA = FeedSpec("sea", ("SEA",), "array",
               lambda: {"_j_sea": F.from_json("body", SEA_DDL)},
               lambda: first_reason((_none(F.col("_j_sea")), "empty_array")),
               lambda: F.transform(F.col("_j_sea"), _sea_item))


# --- SLC --------------------------------------------------------------------

SLC_DDL = "rightnow string, precheck string, precheck_checkpoints map<string, map<string, string>>"


def _slc_entries():
    terminals = F.filter(F.map_values(F.col("_j_slc.precheck_checkpoints")), lambda m: m.isNotNull())
    return F.flatten(F.transform(terminals, lambda m: F.map_entries(m)))


def _slc_item(e):
    now = to_minutes_int(num(F.col("_j_slc.rightnow")))
    pre_on = F.coalesce(num(F.col("_j_slc.precheck")) == 1, F.lit(False))
    is_open = F.coalesce(e["value"] == "Open", F.lit(False))
    return item(e["key"], wait_time=F.when(is_open, now), pre_check=F.when(is_open & pre_on, now))


SLC = FeedSpec("slc", ("SLC",), "object",
               lambda: {"_j_slc": F.from_json("body", SLC_DDL)},
               lambda: first_reason((_none(_slc_entries()), "empty_map")),
               lambda: F.transform(_slc_entries(), _slc_item))


JSON_FEEDS = [CLT, IAH, MCO, MIA, PHX, BOS_LAS, DCA, DEN, DFW, DTW, PDX, SEA, SLC]
