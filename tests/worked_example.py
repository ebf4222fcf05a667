"""A small made-up stored state and landed feed whose results are worked out by hand."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq

from rostersync.schemas import TABLES

UTC = dt.timezone.utc


def _t(y, m, d, h=17):
    return dt.datetime(y, m, d, h, 0, tzinfo=UTC)


MEMBERS = [(10, "Ana", "CORE"), (11, "Bo", "CORE"), (12, "Cy", "TRAINEE")]
SHOWS = [
    (1, "A1", "Alpha", _t(2026, 3, 5), "SHOW"),
    (2, "A2", "Beta", _t(2026, 3, 7), None),
    (3, "E3", "Gamma", _t(2026, 3, 8), "EVENT"),
    (4, "A4", "Old", _t(2023, 6, 1), "SHOW"),
    (5, "A5", "Delta", _t(2026, 3, 14), "SHOW"),
]
LINKS = [(1, 10), (1, 11), (2, 10), (3, 11), (5, 12), (5, 99)]


def _member(mid, name):
    return {"member_id": mid, "name": name, "type": "CORE", "photo": "x"}


# Detail data objects by (type, code); None stands for an error status.
DETAILS = {
    ("SHOW", "A1"): {"theater_show_id": 1, "code": "A1", "title": "Alpha 2", "date": "2026-03-05T17:00:00.000Z",
                     "roster": [_member(11, "Bo"), _member(13, "Di")]},
    ("SHOW", "A2x"): {"theater_show_id": 2, "code": "A2x", "title": "Beta", "date": "2026-03-07T17:00:00Z",
                      "roster": [_member(10, "Ana R.")]},
    ("SHOW", "A6"): {"theater_show_id": 6, "code": "A6", "title": "Zeta “Q”", "date": "2026-04-01T00:00:00+07:00"},
    ("SHOW", "A7"): {"theater_show_id": 7, "code": "A7", "title": "Seven", "date": "2026-03-20T17:00:00Z", "roster": None},
    ("SHOW", "A8"): None,
    ("EVENT", "E3"): {"event_id": 3, "code": "E3", "is_in_theater": False, "date": "2026-03-08T17:00:00Z"},
    ("EVENT", "E9"): {"event_id": 9, "code": "E9", "title": "Eta", "date": "2026-04-03T17:00:00Z", "is_in_theater": True,
                      "roster": [_member(11, "Bo B.")]},
}
LISTINGS = {"SHOW": ["A1", "A2x", "A6", "", "A7", "A8"], "EVENT": ["E3", "E9"]}

EXPECTED_MESSAGES = [
    ("digest", "**[NEW DATA]** Schedules added this sync:\n- 2026-04: 2 new schedules"),
    ("update", "**[UPDATE] SHOW A1 (Alpha 2)**\n- Title: `Alpha` -> `Alpha 2`\n- Members Added (IDs): {13}\n- Members Removed (IDs): {10}"),
]
EXPECTED_DOCUMENTS = {
    "2026-03": '{"schedules":[[1,"A1","Alpha 2",1772730000,"S",[11,13]],[2,"A2","Beta",1772902800,"S",[10]],'
               '[3,"E3","Gamma",1772989200,"E",[11]],[5,"A5","Delta",1773507600,"S",[12]],'
               '[6,"A6","Zeta \\u201cQ\\u201d",1774976400,"S",[]]]}',
    "2026-04": '{"schedules":[[9,"E9","Eta",1775235600,"E",[11]]]}',
}
EXPECTED_MEMBERS = {10: "Ana", 11: "Bo B.", 12: "Cy", 13: "Di"}


def _write(root, name, rows):
    schema = pa.schema([
        pa.field(c.split()[0], {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
                                "timestamp": pa.timestamp("us", tz="UTC"), "boolean": pa.bool_()}[c.split()[1]])
        for c in TABLES[name].split(", ")
    ])
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)}, schema=schema), f"{root}/{name}.parquet")


def write_tables(root):
    fetched = _t(2026, 3, 1, 1)
    listings = [
        (1, t, 2026, 3, 200, fetched, json.dumps({"data": [{"reference_code": c} for c in codes], "total": len(codes)}))
        for t, codes in LISTINGS.items()
    ]
    details = [
        (1, t, code, 404 if data is None else 200, fetched, "<html>not found</html>" if data is None else json.dumps({"data": data}))
        for (t, code), data in DETAILS.items()
    ]
    _write(root, "listing_responses", listings)
    _write(root, "detail_responses", details)
    _write(root, "shows", SHOWS)
    _write(root, "show_members", LINKS)
    _write(root, "members", MEMBERS)
    _write(root, "event_reviews", [])
