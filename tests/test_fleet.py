"""Use of taxis: each question against a plain Python version over the same trips, and small cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from fareline.operators import fleet
from fareline.plans import catalog
from fareline.plans.star import build_star

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, sf0001):
    return sf0001.replace("sf0.001", request.param)


@pytest.fixture(scope="module")
def trips(spark, folder):
    return build_star(spark, folder, numbered=False).timed().collect()


@pytest.fixture(scope="module")
def zones(spark, folder):
    return {r["id"]: r for r in catalog.load_locations(spark, folder).collect()}


def once(trips):
    """Rides without those metered twice."""
    return list({tuple(r): r for r in trips}.values())


def test_revenue_per_taxi_hour(spark, folder, trips, zones):
    groups = defaultdict(list)
    for t in trips:
        if t.dropoff_ts >= t.pickup_ts and t.pickuplocation in zones:
            groups[t.pickuplocation, t.pickup_ts.hour].append(t)
    found = {(r[0], r[1]): r for r in catalog.revenue_per_taxi_hour(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        row, hours = found[key], sum((t.dropoff_ts - t.pickup_ts for t in own), dt.timedelta()) / HOUR
        revenue = sum(t.totalamount for t in own)
        assert (row.zone, row.tripcount, row.revenue) == (zones[key[0]].zone, len(own), revenue)
        assert row.occupiedhours == pytest.approx(hours)
        assert row.revenueperhour == (pytest.approx(float(revenue) / hours) if hours else None)


def test_zones_short_together(spark, folder, trips, zones):
    missing = Counter()
    for t in trips:
        missing[t.pickup_ts.date(), t.pickup_ts.hour, t.pickuplocation] += 1
        missing[t.dropoff_ts.date(), t.dropoff_ts.hour, t.dropofflocation] -= 1
    hours = defaultdict(list)
    for (date, hour, zone), n in sorted(missing.items()):
        if n > 0 and zone in zones:
            hours[date, hour].append(zone)
    counts = Counter(group for own in hours.values() for size in (1, 2) for group in combinations(own, size))
    want = {g: n for g, n in counts.items() if n >= Fraction("0.01") * len(hours)}
    found = catalog.zones_short_together(spark, folder, max_size=2, min_support=0.01).collect()
    assert {tuple(r.zones): r.hours for r in found} == want
    assert all(r.k == len(r.zones) and r.support == r.hours / len(hours) for r in found)


def test_fleet_in_use(spark, folder, trips):
    changes, driven = defaultdict(Counter), Counter()
    for t in once(trips):
        day = dt.datetime.combine(t.pickup_ts.date(), dt.time())
        while day < t.dropoff_ts and t.dropoff_ts > t.pickup_ts:
            start, end = max(t.pickup_ts, day), min(t.dropoff_ts, day + DAY)
            changes[day.date()][start] += 1
            changes[day.date()][end] -= 1
            driven[day.date()] += (end - start) / HOUR
            day += DAY
    want = {}
    for date, own in changes.items():
        rides, peak = 0, (0, None)
        for moment in sorted(own):
            rides += own[moment]
            if rides > peak[0]:
                peak = rides, moment
        want[date] = peak
    found = catalog.fleet_in_use(spark, folder).collect()
    assert {r.date: (r.peaktrips, r.peakat) for r in found} == want
    assert all(r.taxihours == pytest.approx(driven[r.date]) for r in found)


def most_pairs(times, limit):
    pairs, waiting = 0, None
    for time in sorted(times):
        if waiting is not None and time - waiting <= limit:
            pairs, waiting = pairs + 1, None
        else:
            waiting = time
    return pairs


def test_shareable_rides(spark, folder, trips, zones):
    groups = defaultdict(list)
    for t in once(trips):
        if t.dropofflocation in zones and zones[t.dropofflocation].borough is not None:
            groups[t.pickuplocation, zones[t.dropofflocation].borough].append(t.pickup_ts)
    for minutes in (5, 600):
        want = {key: (len(own), most_pairs(own, dt.timedelta(minutes=minutes))) for key, own in groups.items()}
        assert {(r[0], r[1]): (r[2], r[3]) for r in catalog.shareable_rides(spark, folder, minutes).collect()} == want


def test_peak_and_chains_over_midnight(spark):
    """Made-up rides: one lasts over two nights, one ends as another starts, three wait around midnight."""
    at = lambda day, hour, minute: dt.datetime(2023, 5, day, hour, minute)
    rides = spark.createDataFrame([(1, at(1, 20, 0), at(3, 0, 0)), (1, at(2, 0, 0), at(2, 1, 0)), (1, at(2, 1, 0), at(2, 2, 0)),
                                   (1, at(2, 3, 0), at(2, 3, 0))], "z int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    found = {tuple(r) for r in fleet.fleet_in_use(rides).collect()}
    assert found == {(dt.date(2023, 5, 1), 1, at(1, 20, 0), 4.0), (dt.date(2023, 5, 2), 2, at(2, 0, 0), 26.0)}
    assert most_pairs([at(1, 8, 4 * i) for i in range(4)], dt.timedelta(minutes=5)) == 2
