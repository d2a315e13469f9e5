"""Small hand-built documents for tests. All ids, names and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 10, 0, 0, tzinfo=UTC)


def answer(qid, rtype="text", value='""', labels=(), files=None, remarks='""', criteria="C1", ecm="OB",
           gps=None, instance_files=None, payload=True, **scores):
    return {
        "qid": qid, "criteriaId": criteria, "responseType": rtype, "evidenceMethod": ecm, "value": value,
        "payload": {"question": [f"Question {qid}?"], "labels": list(labels)} if payload else None,
        "remarks": remarks, "gpsLocation": gps, "fileName": files, "instanceFileName": instance_files,
        "maxScore": scores.get("maxScore"), "scoreAchieved": scores.get("scoreAchieved"),
        "percentageScore": scores.get("percentageScore"),
        "pointsBasedScoreInParent": scores.get("pointsBasedScoreInParent"),
    }


def files(*names):
    return [{"name": n, "sourcePath": f"s/{n}"} for n in names]


def observation(_id, answers, completed=True, updated=T0, created=None, solution="S1", entity="E1",
                user="U1", app="fieldkit", title="Observation 1", **extra):
    row = {
        "_id": _id, "status": "completed" if completed else "started", "title": title, "submissionNumber": 1,
        "createdBy": user, "createdAt": created or updated - dt.timedelta(days=2), "updatedAt": updated,
        "completedDate": updated if completed else None, "observationId": "OB1", "solutionId": solution,
        "solutionExternalId": "SOL-1", "programId": "P1", "programExternalId": "PGM-1", "entityId": entity,
        "entityExternalId": "X1", "entityType": "school", "entityTypeId": "T1",
        "entityInformation": {"name": "School One", "schoolTypes": [], "administrationTypes": []},
        "appInformation": {"appName": app} if app is not None else None,
        "isAPrivateProgram": False, "isRubricDriven": False, "criteriaLevelReport": False,
        "pointsBasedMaxScore": None, "pointsBasedScoreAchieved": None, "pointsBasedPercentageScore": None,
        "evidencesStatus": None, "answers": answers, "themes": None, "criteria": None,
    }
    row.update(extra)
    return row


def survey(_id, answers, completed=True, updated=T0, user="U1", solution="S1", **extra):
    row = {
        "_id": _id, "status": "completed" if completed else "started", "createdBy": user,
        "createdAt": updated - dt.timedelta(days=1), "updatedAt": updated,
        "completedDate": updated if completed else None, "surveyId": "SV1", "solutionId": solution,
        "solutionExternalId": "SOL-1", "programId": "P1", "programExternalId": "PGM-1",
        "isAPrivateProgram": False, "appInformation": {"appName": "fieldkit"},
        "pointsBasedMaxScore": None, "pointsBasedScoreAchieved": None, "pointsBasedPercentageScore": None,
        "answers": answers,
    }
    row.update(extra)
    return row


def question(_id, rtype="text", options=(), criteria="C1"):
    return {"_id": _id, "externalId": f"EXT-{_id}", "question": [f"Question {_id}?"], "responseType": rtype,
            "criteriaId": criteria, "options": [{"value": v, "label": lab} for v, lab in options]}


def profile(user_id, **keys):
    return {"user_id": user_id, "profile": keys}
