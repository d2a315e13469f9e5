"""Evidence counting, evidence links and the school geofence."""

import math
import random

from builders import answer, observation, question
from fieldfacts.plans.answers import answer_geofence_check


def vincenty_m(lat1, lon1, lat2, lon2):
    """Vincenty's inverse method on WGS-84, iterated to convergence (test reference)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    if (lat1, lon1) == (lat2, lon2):
        return 0.0
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    lam0 = lam = math.radians(lon2 - lon1)
    for _ in range(200):
        sin_s = math.hypot(math.cos(u2) * math.sin(lam),
                           math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        cos_s = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        sigma = math.atan2(sin_s, cos_s)
        sin_a = math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_s
        cos2a = 1 - sin_a ** 2
        c2sm = cos_s - 2 * math.sin(u1) * math.sin(u2) / cos2a if cos2a else 0.0
        c = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev = lam
        lam = lam0 + (1 - c) * f * sin_a * (sigma + c * sin_s * (c2sm + c * cos_s * (-1 + 2 * c2sm ** 2)))
        if abs(lam - prev) < 1e-13:
            break
    u_sq = cos2a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = big_b * sin_s * (c2sm + big_b / 4 * (cos_s * (-1 + 2 * c2sm ** 2)
                                              - big_b / 6 * c2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * big_a * (sigma - ds)


def test_geofence_boundary(spark, tables):
    answers = {"a": answer("q1", gps="0,0.001796"), "b": answer("q2", gps="0,0.001797"),
               "c": answer("q3", gps=""), "d": answer("q4", gps=None)}
    ents = [{"_id": "E1", "entityType": "school", "metaInformation": {"gpsLocation": "0,0"}}]
    base = tables(observation_submissions=[observation("S", answers), observation("T", {"a": answer("q5", gps="0,0")},
                                                                                  entity="E2")],
                  entities=ents)
    got = {r.question_id: (r.location_validated_with_geotag, r.distance_in_meters)
           for r in answer_geofence_check(spark, base).collect()}
    assert got == {"q1": ("verified", 199), "q2": ("not verified", 200),
                   "q3": ("gps location not found for question", None),
                   "q4": ("gps location not found for question", None),
                   "q5": ("gps location not found for school", None)}


def test_geofence_rates_count_each_verdict(spark, tables):
    from fieldfacts.plans.answers import geofence_verification_rate
    points = {"near": "0,0.001", "far": "0,1", "none": None}
    schools = [{"_id": "E1", "entityType": "school", "metaInformation": {"gpsLocation": "0,0"},
                "relatedEntities": [{"_id": "D1", "entityType": "district"}]},
               {"_id": "E2", "entityType": "school", "metaInformation": {"gpsLocation": ""}, "relatedEntities": None}]
    answers = {q: answer(q, gps=p) for q, p in points.items()}
    base = tables(observation_submissions=[observation("X", answers), observation("Y", answers, entity="E2")], entities=schools)
    got = {r.district_id: tuple(r)[2:] for r in geofence_verification_rate(spark, base).collect()}
    assert got["D1"] == (3, 1, 1, 0, 1, 0.5)
    assert got[None][0] == 3 and got[None][1:3] == (0, 0) and got[None][-1] is None
