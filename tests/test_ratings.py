"""Ratings satisfy the equation that defines them."""

import math

import pytest

from pitlane.plans import ingest, ratings


def expected_wins(own: float, other: float) -> float:
    return 1 / (1 + 10 ** ((other - own) / 400))


def test_two_drivers(spark):
    got = {r.driver_id: r for r in ratings.rated(spark.createDataFrame([(1, 2, 3), (2, 1, 1)], "driver_id long, opponent long, wins long")).collect()}
    lead = got[1].rating - 1500
    assert (got[1].wins, got[1].losses, got[2].wins) == (3, 1, 1)
    assert got[1].rating + got[2].rating == pytest.approx(3000)
    assert 3 - 4 * expected_wins(lead, -lead) == pytest.approx(lead / 200, abs=0.003)


def test_no_duels(spark):
    assert ratings.rated(spark.createDataFrame([], "driver_id long, opponent long, wins long")).count() == 0


def test_every_driver_of_the_feed(spark, medium):
    places: dict = {}
    for r in ingest.ingest_results(spark, medium).collect():
        if None not in (r.driver_id, r.constructor_id, r.position_order):
            team = places.setdefault((r.race_id, r.constructor_id), {})
            team[r.driver_id] = min(team.get(r.driver_id, math.inf), r.position_order)
    pairs = [(a, b) for t in places.values() for a in t for b in t if t[a] < t[b]]
    got = {r.driver_id: r for r in ratings.teammate_rating(spark, medium).collect()}
    assert set(got) == {d for pair in pairs for d in pair}
    surplus = dict.fromkeys(got, 0.0)
    for a, b in pairs:
        chance = expected_wins(got[a].rating, got[b].rating)
        surplus[a] += 1 - chance
        surplus[b] -= 1 - chance
    assert sum(r.wins for r in got.values()) == len(pairs)
    assert max(abs(surplus[d] - (got[d].rating - 1500) / 200) * 200 for d in got) < 0.6  # points, at most
    assert sum(r.rating for r in got.values()) / len(got) == pytest.approx(1500, abs=0.5)
