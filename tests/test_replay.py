"""The batch replay against one that handles a request at a time."""

import os

import pytest

from tests import brute_replay
from tests.conftest import data_root
from tillpoint.plans import jobs
LOGS = ["api_requests", "contested_requests"]


@pytest.mark.parametrize("folder", ["odd"])
def test_change_log_equals_one_by_one(spark, folder):
    path = os.path.join(data_root(), folder)
    tables, log = brute_replay.read(path, "api_requests")
    log = [r for r in log if r["method"] in ("PUT", "DELETE")]
    _, shop = brute_replay.replay(tables, log)

    def shown(v):
        return v if v is None else str(v).lower() if isinstance(v, bool) else str(v)

    who = {r["seq"]: (r["user_id"], r["ip_address"], r["received_at"]) for r in log}
    expected = sorted((s, c, t, i, shown(a), shown(b), *who[s]) for s, c, t, i, a, b in shop.changes)
    got = sorted(map(tuple, jobs.change_log(spark, path).collect()), key=lambda r: r[:4])
    assert got == sorted(expected, key=lambda r: r[:4]) and len(got) > 100
