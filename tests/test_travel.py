"""Neighbouring observations of one observer, on made-up visits."""

import datetime as dt
import random

from builders import T0, observation
from fieldfacts.operators.ranking import with_previous
from fieldfacts.plans.progress import observer_travel_check


def entity(key, gps):
    return {"_id": key, "entityType": "school", "metaInformation": {"name": key, "gpsLocation": gps}}


def test_speed_between_entities(spark, tables):
    visits = [("a", 0, "E1", "U1"), ("b", 2, "E2", "U1"), ("c", 3, "E2", "U1"), ("d", 30, "E3", "U1"), ("e", 31, "E1", "U1"),
              ("f", 31, "E2", "U1"), ("g", 1, "E1", "U2"), ("h", 2, "E4", "U2"), ("i", 5, "E1", None)]
    subs = [observation(i, {}, updated=T0 + dt.timedelta(hours=h), entity=e, user=u, solution=i) for i, h, e, u in visits]
    base = tables(observation_submissions=subs, entities=[entity("E1", "0,0"), entity("E2", "0,1"), entity("E3", ""), entity("E4", "95,0")])
    got = {r.submission_id: (r.previous_submission_id, round(r.distance_km, 3), r.hours_between, r.speed_kmh and round(r.speed_kmh, 3))
           for r in observer_travel_check(spark, base).collect()}
    assert got == {"b": ("a", 111.319, 2.0, 55.66), "f": ("e", 111.319, 0.0, None)}


def test_neighbours_over_days_equal_one_sorted_list(spark):
    draw = random.Random(4)
    rows = [(draw.choice("xy"), T0 + dt.timedelta(hours=draw.randrange(200)), k) for k in range(300)]
    df = spark.createDataFrame(rows, "who string, at timestamp, id int")
    got = {r.id: r.before and r.before.id for r in with_previous(df, ["who"], "at", "id").collect()}
    want = {}
    for who in "xy":
        own = [r[2] for r in sorted(rows, key=lambda r: (r[1], r[2])) if r[0] == who]
        want |= dict(zip(own, [None, *own]))
    assert got == want
