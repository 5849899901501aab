"""Batch questions on a dozen hand-made events chosen to sit on every boundary.

Homes: ann in Ismaning, bob and cat in Cluj, eve in Passau (eve has no events); dan has
events but no home.
"""

import datetime as dt

import pytest

from candyflow.operators import counts, lookup, quality, reports
from candyflow.schema import CRUSH_LOG, HOME_CITIES

EVENTS = [
    ("RED", "HSTRIPES", "ann", "12:00"),
    ("RED", "VSTRIPES", "ann", "09:00"),
    ("RED", "WRAPPED", "ann", "12:00"),
    ("BLUE", "HSTRIPES", "ann", "14:30"),
    ("BLUE", "PLAIN", "ann", "14:30"),
    ("GREEN", "PLAIN", "ann", "14:00"),
    ("GREEN", "PLAIN", "ann", "15:00"),
    ("BLUE", "WRAPPED", "bob", "12:01"),
    ("YELLOW", "WRAPPED", "bob", "12:59"),
    ("PURPLE", "WRAPPED", "cat", "13:00"),
    ("ORANGE", "HSTRIPES", "cat", "14:30"),
    ("BLUE", "HSTRIPES", "dan", "14:30"),
]
HOMES = [("ann", "Ismaning"), ("bob", "Cluj"), ("cat", "Cluj"), ("eve", "Passau")]


def _us(hhmm: str) -> int:
    h, m = map(int, hhmm.split(":"))
    return (h * 60 + m) * 60_000_000


@pytest.fixture(scope="module")
def events(spark):
    day = dt.datetime(2026, 3, 2)
    rows = [
        (i, day + dt.timedelta(microseconds=_us(t)), u, (c, d), _us(t), 0)
        for i, (c, d, u, t) in enumerate(EVENTS)
    ]
    return spark.createDataFrame(rows, CRUSH_LOG)


@pytest.fixture(scope="module")
def homes(spark):
    return spark.createDataFrame(HOMES, HOME_CITIES)


def as_dict(df, key="color", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_red_striped_counts_both_stripes(events):
    assert counts.count_red_striped(events).first()["n"] == 2


def test_wrapped_in_range_excludes_both_bounds(events):
    assert counts.count_wrapped_in_range(events).first()["n"] == 2


def test_count_by_color(events):
    assert as_dict(counts.count_by_color(events)) == {
        "RED": 3, "PURPLE": 1, "ORANGE": 1, "YELLOW": 1, "BLUE": 4, "GREEN": 2,
    }


def test_blue_by_deco(events):
    assert as_dict(counts.count_blue_by_deco(events), "deco") == {"PLAIN": 1, "HSTRIPES": 2, "WRAPPED": 1}


@pytest.mark.parametrize("broadcast", [True, False])
def test_count_by_city_puts_unknown_players_in_null(events, homes, broadcast):
    assert as_dict(counts.count_by_city(events, homes, broadcast), "city") == {
        "Ismaning": 7, "Cluj": 4, None: 1,
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_known_city_drops_unknown_players(events, homes, broadcast):
    assert as_dict(counts.count_by_known_city(events, homes, broadcast), "city") == {"Ismaning": 7, "Cluj": 4}


def test_city_colors_in_range_excludes_bounds_and_other_cities(events, homes):
    assert as_dict(counts.city_colors_in_range(events, homes, "Ismaning")) == {"BLUE": 2}


def test_avg_per_minute_divides_by_occupied_minutes(events):
    row = counts.avg_per_minute(events).first()
    assert (row["events"], row["minutes"], row["avg"]) == (4, 2, 2.0)


def test_avg_per_minute_without_rows_is_null(events):
    row = counts.avg_per_minute(events, "MAUVE").first()
    assert (row["events"], row["minutes"], row["avg"]) == (0, 0, None)


def test_deco_surplus_keeps_only_players_with_wrapped(events):
    assert as_dict(counts.deco_surplus_per_user(events), "user", "surplus") == {"ann": 1}
    assert as_dict(counts.deco_surplus_by_join(events), "user", "surplus") == {"ann": 1}


def test_lookup_keeps_every_row(events, homes):
    joined = lookup.with_home_city(events, homes)
    assert joined.count() == len(EVENTS)
    assert joined.where("user = 'dan'").first()["city"] is None


def test_basic_report_single_counts_present_when_zero(spark, homes):
    empty = spark.createDataFrame([], CRUSH_LOG)
    rows = {(r["question"], r["grp"]): r["n"] for r in reports.basic_crush_report(empty, homes).collect()}
    assert rows == {("events", None): 0, ("red_striped", None): 0, ("wrapped_12_13", None): 0}


def test_unknown_user_report(events, homes):
    rows = quality.unknown_user_report(events, homes).collect()
    assert [(r["user"], r["n"], r["known_after_trim"]) for r in rows] == [("dan", 1, False)]


@pytest.mark.parametrize("strategy", ["merge", "broadcast"])
def test_city_counts_agree_under_both_join_strategies(events, homes, strategy):
    got = as_dict(counts.city_counts_with_join(events, homes, strategy), "city")
    assert got == {"Ismaning": 7, "Cluj": 4}


def test_unknown_join_strategy_is_refused(events, homes):
    with pytest.raises(ValueError):
        counts.city_counts_with_join(events, homes, "nested-loop")


def test_a_player_has_one_row_besides_the_afternoon_colours(spark):
    hours = [(h, candy) for h in (9, 12, 14, 20, None) for candy in [("RED", "PLAIN"), ("RED", "WRAPPED"), ("BLUE", "PLAIN"), None]]
    rows = [(i, None, "ann", candy, h and (h * 60 + 30) * 60_000_000, 0) for i, (h, candy) in enumerate(hours)]
    got = {(r["afternoon"], r["color"]): r["n"] for r in reports.player_counts(spark.createDataFrame(rows, CRUSH_LOG)).collect()}
    assert got == {(False, None): 16, (True, "RED"): 2, (True, "BLUE"): 1, (True, None): 1}
