"""Jobs without an exact reference SQL, checked against brute force or their
stated error bounds on the dirty tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from streamlens.plans import logins, sensors
from tests.conftest import duck


def test_quantiles_within_rank_bound(spark, odd_dir):
    rows = duck(odd_dir).execute(
        "SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)").fetchall()
    groups = defaultdict(list)
    for sid, ts, temp, _ in rows:
        groups[(sid, ts - ts % 3600)].append(temp)
    got = sensors.approx_temp_quantiles_hourly(spark, odd_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        temps = sorted(groups[(r["id"], int(r["hour_start"].timestamp()))])
        n = len(temps)
        assert r["n"] == n and r["p50"] <= r["p95"]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_shared_ip_groups_match_union_find(spark, odd_dir):
    rows = duck(odd_dir).execute(
        "SELECT DISTINCT uid, ip FROM login_events WHERE status = 'fail' AND ip IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = defaultdict(list)
    for uid, ip in rows:
        find(("u", uid))
        by_ip[ip].append(uid)
    for uids in by_ip.values():
        for other in uids[1:]:
            a, b = find(("u", uids[0])), find(("u", other))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for uid, _ in rows:
        members[find(("u", uid))].append(uid)
    want = {}
    for group in members.values():
        ids = set(group)
        for uid in ids:
            want[uid] = (min(ids), len(ids))
    got = {r["uid"]: (r["group_id"], r["group_size"]) for r in logins.shared_ip_user_groups(spark, odd_dir).collect()}
    assert got == want


def test_alarm_messages_parse_to_alarms(spark, odd_dir):
    alarms = {r["seq"]: r for r in sensors.temp_jump_alarms(spark, odd_dir).collect()}
    msgs = sensors.jump_alarm_messages(spark, odd_dir).collect()
    assert len(msgs) == len(alarms)
    for m in msgs:
        a = alarms[m["seq"]]
        body = json.loads(m["value"])
        assert m["key"] == a["id"] == body["id"]
        assert body["ts"] == a["ts"]
        assert math.isclose(body["prev_temp"], a["prev_temp"]) and math.isclose(body["temp"], a["temp"])
        assert set(body) == {"id", "ts", "prev_temp", "temp"}
