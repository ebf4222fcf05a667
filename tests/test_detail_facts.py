"""What is read from detail payloads of every shape."""

import pytest

from rostersync.operators import ingest
from rostersync.schemas import DETAIL_RESPONSES

# Made-up rosters: as JSON text (None: left out), whether they are bad, and the members read.
ROSTERS = [
    (None, False, []), ("[]", False, []), ("null", True, []), ("{}", True, []), ('"a"', True, []), ("[1]", True, [None]),
    ("[null]", True, [None]),
    ('[{"member_id":1,"name":"n","type":"t"}]', False, [(1, "n", "t")]),
    ('[{"member_id":1,"name":null,"type":"t"}]', True, [(1, None, "t")]),
    ('[{"member_id":1,"type":"t"}]', True, [(1, None, "t")]),
    ('[{"member_id":"x","name":"n","type":"t"}]', False, [(None, "n", "t")]),
]


@pytest.fixture(scope="module")
def facts(spark):
    def row(code, body):
        return (1, "SHOW", code, 200, None, body)

    rosters = [row(f"r{i}", '{"data":{"theater_show_id":1,"code":"c","title":"t","date":"2026-01-01T00:00:00Z"%s}}' % (f',"roster":{x}' if x else ""))
               for i, (x, _, _) in enumerate(ROSTERS)]
    others = [row(f"b{i}", x) for i, x in enumerate(['{"data":[]}', '{"data":null}', "{}", "[]", "3", "cut {"])]
    return {r.reference_code: r for r in ingest.detail_facts(spark.createDataFrame(rosters + others, DETAIL_RESPONSES)).collect()}


def test_rosters_of_every_kind(facts):
    for i, (_, bad, members) in enumerate(ROSTERS):
        found = facts[f"r{i}"]
        assert found.data_ok and not found.fields_missing and found.schedule_id == 1
        assert (found.roster_bad, [m and tuple(m) for m in found.roster]) == (bad, members)


def test_payloads_without_a_data_object(facts):
    bodies = [r for code, r in facts.items() if code.startswith("b")]
    assert len(bodies) == 6 and not any(r.data_ok or r.roster_bad or r.roster for r in bodies) and all(r.fields_missing for r in bodies)
