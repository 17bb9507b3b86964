"""Golden results on small hand-built inputs: the classic sensor sample, words,
order and login sequences, and the edge cases each rule is about."""

from __future__ import annotations

import pytest

from streamlens.plans import lines, logins, names, orders, sensors
from tests.conftest import rows_of

T0 = 1547718000
READINGS_SCHEMA = "id STRING, ts BIGINT, temp DOUBLE, seq BIGINT, arrived_at TIMESTAMP"

# The sensor sample: (offset from T0, sensor, temperature), in arrival order.
SAMPLE = [
    (199, "train_1", 35.8), (200, "train_2", 35.9), (201, "train_2", 35.9), (202, "train_2", 36.1),
    (204, "train_3", 36.2), (205, "train_6", 36.5), (206, "train_7", 35.8), (207, "train_1", 35.9),
    (208, "train_2", 36.7), (210, "train_1", 38.1), (211, "train_1", 38.1), (213, "train_2", 35.9),
]


def readings_rows(items, base=T0):
    import datetime
    start = datetime.datetime(2019, 1, 17)
    return [(sid, base + t, temp, i, start + datetime.timedelta(seconds=i)) for i, (t, sid, temp) in enumerate(items)]


@pytest.fixture
def sample_dir(table_dir):
    return table_dir(train_readings=(readings_rows(SAMPLE), READINGS_SCHEMA))


def test_tumbling_hottest_keeps_first_of_equal_readings(spark, sample_dir):
    out = sensors.custom_watermark_max(spark, sample_dir)
    got = {(r["id"], r["ts"] - T0) for r in out.collect()}
    assert len(got) == 9
    assert {("train_1", 199), ("train_1", 207), ("train_1", 210), ("train_2", 202), ("train_2", 208),
            ("train_2", 213)} <= got


def test_sessions_merge_readings_exactly_one_gap_apart(spark, sample_dir):
    out = sensors.session_window_max(spark, sample_dir)
    spans = sorted((r["id"], int(r["session_start"].timestamp()) - T0, int(r["session_end"].timestamp()) - T0)
                   for r in out.collect())
    assert len(spans) == 7
    assert ("train_1", 199, 204) in spans and ("train_1", 207, 216) in spans
    assert ("train_2", 200, 207) in spans and ("train_2", 208, 218) in spans


def test_group_tumble_counts_and_maxima(spark, sample_dir):
    out = sensors.group_tumble(spark, sample_dir)
    got = sorted((r["id"], int(r["window_end"].timestamp()) - T0, r["cnt"], r["max_temp"]) for r in out.collect())
    assert len(got) == 8
    assert ("train_1", 200, 1, 35.8) in got and ("train_1", 210, 1, 35.9) in got
    assert ("train_1", 220, 2, 38.1) in got and ("train_2", 210, 4, 36.7) in got
    assert ("train_2", 220, 1, 35.9) in got


def test_group_session_with_ten_second_gap(spark, sample_dir):
    out = sensors.group_session(spark, sample_dir)
    got = {(r["id"], int(r["session_start"].timestamp()) - T0): (int(r["session_end"].timestamp()) - T0, r["cnt"])
           for r in out.collect()}
    assert len(got) == 5
    assert got[("train_1", 199)] == (221, 4) and got[("train_2", 200)] == (223, 5)


def test_moving_average_over_three_rows(spark, sample_dir):
    out = sensors.moving_avg(spark, sample_dir)
    by_id = {}
    for r in sorted(out.collect(), key=lambda r: (r["ts"], r["seq"])):
        by_id.setdefault(r["id"], []).append(r["avg_temp"])
    assert by_id["train_1"] == [35.8, 35.85, 36.6, 37.3667]
    assert by_id["train_2"] == [35.9, 35.9, 35.9667, 36.2333, 36.2333]


def test_rise_alarms_on_sample(spark, sample_dir):
    out = sensors.temp_rise_alarms(spark, sample_dir)
    got = sorted((r["id"], r["run_start"] - T0, r["deadline"] - T0, r["count"]) for r in out.collect())
    assert got == [("train_1", 199, 209, 2), ("train_2", 201, 211, 3)]


def test_retract_changelog_on_sample(spark, sample_dir):
    out = sensors.retract_max_changelog(spark, sample_dir).collect()
    assert sum(r["is_add"] for r in out) == 9
    assert sum(not r["is_add"] for r in out) == 4


def test_every_sample_reading_is_high(spark, sample_dir):
    out = sensors.temp_side_output(spark, sample_dir).collect()
    assert len(out) == 12 and {r["route"] for r in out} == {"high"}


@pytest.mark.parametrize("items,expected", [
    ([(0, "k", 1.0), (10, "k", 2.0)], [(0, 10, 2)]),
    ([(0, "k", 1.0), (5, "k", 2.0), (10, "k", 2.0)], []),
])
def test_rise_alarm_deadline_edges(spark, table_dir, items, expected):
    d = table_dir(train_readings=(readings_rows(items, 0), READINGS_SCHEMA))
    got = sorted((r["run_start"], r["deadline"], r["count"]) for r in sensors.temp_rise_alarms(spark, d).collect())
    assert got == expected


def test_jump_alarm_treats_zero_as_a_value(spark, table_dir):
    temps = [20.0, 30.0, 39.5, 0.0, 25.0, 10.0]
    d = table_dir(train_readings=(readings_rows([(i, "k", t) for i, t in enumerate(temps)], 100), READINGS_SCHEMA))
    got = sorted(r["seq"] for r in sensors.temp_jump_alarms(spark, d).collect())
    assert got == [1, 3, 4, 5]


def test_routing_of_threshold_nan_and_null(spark, table_dir):
    temps = [34.9, 35.0, 35.1, float("nan"), None]
    d = table_dir(train_readings=(readings_rows([(i, "k", t) for i, t in enumerate(temps)], 100), READINGS_SCHEMA))
    got = [r["route"] for r in sorted(sensors.temp_side_output(spark, d).collect(), key=lambda r: r["seq"])]
    assert got == ["main", "main", "high", "main", "main"]


def test_lateness_audit_classes(spark, table_dir):
    arrivals = [(100, 30.0), (107, 31.0), (103, 40.0), (167, 32.0), (104, 50.0)]
    d = table_dir(train_readings=(readings_rows([(t, "k", v) for t, v in arrivals], 0), READINGS_SCHEMA))
    audit = sensors.lateness_audit(spark, d, size_s=5, delay_s=2, lateness_s=60)
    status = {r["ts"]: r["status"] for r in audit.collect()}
    assert status == {100: "on_time", 107: "on_time", 103: "allowed", 167: "on_time", 104: "too_late"}
    final = {r["ts"]: r["temp"] for r in sensors.late_data_window_max(spark, d).collect()}
    assert final[103] == 40.0 and 104 not in final
    late = [r["ts"] for r in sensors.late_reading_side_output(spark, d).collect()]
    assert late == [104]


def test_partition_rule_places_rows(spark, table_dir):
    items = [(0, "aa", 1.0), (1, "bb", 1.0), (2, "cc", 1.0), (3, "aa", 1.0)]
    d = table_dir(train_readings=(readings_rows(items), READINGS_SCHEMA))
    out = sensors.partition_custom(spark, d, hot_id="aa").collect()
    assert sorted((r["id"], r["partition"]) for r in out) == [("aa", 0), ("aa", 0), ("bb", 1), ("cc", 1)]


TEXT_SCHEMA = "line_id BIGINT, line STRING, arrived_at TIMESTAMP"


def text_rows(texts):
    import datetime
    start = datetime.datetime(2025, 6, 2)
    return [(i + 1, t, start + datetime.timedelta(seconds=i)) for i, t in enumerate(texts)]


WORD_SAMPLE = (["a"] * 18 + ["ad", "da"] * 3 + ["as", "sd"] * 2 +
               ["3333", "ads", "d", "das", "ds", "dsa", "sadasda", "sdacascas"])


ORDER_SCHEMA = "order_id BIGINT, behavior STRING, ts BIGINT, event_seq BIGINT"


def test_order_match_and_timeout(spark, table_dir):
    base = 1558430842
    rows = [(1, "create", base, 1), (2, "create", base + 1, 2), (2, "other", base + 3, 3), (2, "pay", base + 8, 4),
            (1, "pay", base + 1078, 5), (2, "pay", base + 8, 4)]
    d = table_dir(order_events=(rows, ORDER_SCHEMA))
    got = sorted((r["order_id"], r["info"], r["pay_seq"]) for r in orders.order_timeouts(spark, d).collect())
    assert got == [(1, "time out", None), (2, "normal", 4)]
    side = [r["order_id"] for r in orders.timeout_side_output(spark, d).collect()]
    assert side == [1]


LOGIN_SCHEMA = "login_id BIGINT, uid BIGINT, ip STRING, status STRING, ts BIGINT"
LOGINS = [(1, 7, "192.0.2.1", "fail", 100), (2, 7, "192.0.2.1", "success", 101), (3, 7, "192.0.2.1", "fail", 102),
          (4, 7, "10.0.0.1", "fail", 103), (5, 7, "192.0.2.1", "fail", 108)]


def test_login_patterns(spark, table_dir):
    d = table_dir(login_events=(LOGINS, LOGIN_SCHEMA))
    twice = sorted((r["first_ts"], r["second_ts"]) for r in logins.fail_twice(spark, d).collect())
    assert twice == [(100, 102), (102, 103)]
    nxt = sorted((r["first_ts"], r["second_ts"]) for r in logins.fail_next(spark, d).collect())
    assert nxt == [(102, 103)]
    bursts = sorted((r["first_ts"], r["last_ts"], r["n_events"]) for r in logins.fail_bursts(spark, d).collect())
    assert bursts == [(100, 100, 1), (100, 102, 2), (102, 102, 1), (108, 108, 1)]
    assert len(logins.fail_bursts(spark, d, within_s=60).collect()) == 6


def test_bursts_with_equal_timestamps(spark, table_dir):
    rows = [(1, 7, "192.0.2.9", "fail", 100), (2, 7, "192.0.2.9", "fail", 100), (3, 7, "192.0.2.9", "fail", 102)]
    d = table_dir(login_events=(rows, LOGIN_SCHEMA))
    got = sorted((r["first_login_id"], r["last_login_id"]) for r in logins.fail_bursts(spark, d).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3)]


def test_window_join_pairs_only_within_one_window(spark, table_dir):
    d = table_dir(class_assignments=([("n", "c1", 100), ("n", "c2", 101), ("n", "c3", 106)], "name STRING, class STRING, ts BIGINT"),
                  age_reports=([("n", 1, 104), ("n", 2, 110)], "name STRING, age INT, ts BIGINT"))
    got = sorted((r["class"], r["age"]) for r in names.class_age_window_join(spark, d).collect())
    assert got == [("c1", 1), ("c2", 1)]


def test_line_parsing_rules(spark, table_dir):
    texts = ["s,1,2.5,extra", "s,1", "s,x,2.5", "s,1,2.5,,", " s,1,2", ",1,2", "s,1,3.466e+01", "s,1.5,2", ""]
    d = table_dir(reading_lines=([(i + 1, t) for i, t in enumerate(texts)], "line_no BIGINT, line STRING"))
    got = {r["line_no"]: (r["valid"], r["temp"]) for r in lines.parse_sensor_lines(spark, d).collect()}
    assert got[1] == (True, 2.5) and got[4] == (True, 2.5) and got[5] == (True, 2.0) and got[7] == (True, 34.66)
    assert not got[2][0] and not got[3][0] and not got[6][0] and not got[8][0] and not got[9][0]
    reasons = {r["reason"]: r["n_lines"] for r in lines.quarantine_report(spark, d).collect()}
    assert reasons == {"ok": 4, "too_few_fields": 2, "bad_ts": 2, "empty_id": 1}
    assert rows_of(lines.rejected_lines(spark, d), ["line_no"]) == [(2,), (3,), (6,), (8,), (9,)]
