"""Project fan-out, full refresh publishing and status routing."""

import datetime as dt

from builders import T0, observation, profile
from fieldfacts.plans.projects import project_facts, task_overdue_report
from fieldfacts.plans.status import observation_status, submission_app_routing


def project(_id, user="U1", categories=None, tasks=None, updated=T0, **extra):
    row = {"_id": _id, "projectTemplateId": None, "title": "Plan", "status": "completed", "userId": user,
           "solutionInformation": None, "createdAt": updated, "updatedAt": updated, "isDeleted": None,
           "categories": categories, "tasks": tasks}
    row.update(extra)
    return row


def task(_id, attachments=None, children=None, **extra):
    row = {"_id": _id, "name": f"Task {_id}", "status": "notStarted", "isDeleted": None,
           "attachments": attachments, "children": children}
    row.update(extra)
    return row


def test_fan_out_counts(spark, tables):
    cats = [{"name": "c1"}, {"name": "c2"}]
    a = task("A", attachments=[{"sourcePath": "x"}, {"sourcePath": "y"}],
             children=[{"_id": f"s{i}"} for i in range(3)])
    b = task("B")
    base = tables(projects=[project("P", categories=cats, tasks=[a, b])], user_profiles=[profile("U1", district="D")])
    rows = project_facts(spark, base).collect()
    assert len(rows) == 2 * (2 * 3 + 1)
    assert {r.district_name for r in rows} == {"D"}
    assert {r.project_completed_date for r in rows} == {"2024-03-01T10:00:00.000Z"}


def test_empty_project_and_unknown_creator(spark, tables):
    base = tables(projects=[project("P"), project("Q", user="nobody")],
                  user_profiles=[profile("U1", school="x"), profile("nobody")])
    rows = project_facts(spark, base).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.project_id, r.task_evidence_status, r.task_deleted_flag, r.school_name) == ("P", False, "false", "")


def test_overdue_date_formats(spark, tables):
    tasks = [task("t1", endDate="2025-06-30"), task("t2", endDate="30/06/2025"),
             task("t3", endDate="2025-06-29T20:00:00.000Z"), task("t4", endDate="2025-07-01"),
             task("t5", endDate=""), task("t6", endDate="2025-01-01", status=" Completed "),
             task("t7", endDate="2025-01-01", isDeleted=True)]
    base = tables(projects=[project("P", tasks=tasks)])
    got = sorted((r.task_id, str(r.end_date), r.days_overdue) for r in task_overdue_report(spark, base).collect())
    assert got == [("t1", "2025-06-30", 1), ("t2", "2025-06-30", 1), ("t3", "2025-06-29", 2)]


def test_app_routing_and_role_rows(spark, tables):
    statuses = [{"name": "A", "notApplicable": True}, {"name": "B", "notApplicable": False},
                {"name": "C", "notApplicable": True}]
    subs = [observation("S1", {}, app="Fieldkit", evidencesStatus=statuses),
            observation("S2", {}, app="learnhub"), observation("S3", {}, app="other"),
            observation("S4", {}, app=" fieldkit")]
    roles_idx = [{"_id": "h1", "_type": "_doc",
                  "_source": {"data": {"userId": "U1", "roles": [
                      {"roleId": "R1", "code": "HM", "entities": ["E1", "E2"]}]}}}]
    ents = [{"_id": "E1", "entityType": "school", "telemetry_entities": [{"district_name": "D1", "school_name": "X"}]},
            {"_id": "E2", "entityType": "school", "telemetry_entities": [{"district_name": "D2"}]}]
    base = tables(observation_submissions=subs, solutions=[{"_id": "S1", "type": "observation", "name": "Sol"}],
                  programs=[{"_id": "P1", "name": "Prog"}], user_profiles=[profile("U1", usersubtype="HM")],
                  user_roles=roles_idx, roles=[{"_id": "R1", "code": "HM", "title": "Head"}], entities=ents)
    rows = observation_status(spark, base).collect()
    per = {}
    for r in rows:
        per.setdefault(r.submission_id, []).append(r)
    assert sorted((k, len(v)) for k, v in per.items()) == [("S1", 2), ("S2", 1)]
    assert {r.ecm_marked_na for r in per["S1"]} == {"A;C;"}
    assert sorted((r.district_name, r.school_name) for r in per["S1"]) == [("D1", "X"), ("D2", None)]
    assert (per["S2"][0].role_title, per["S2"][0].district_name) == ("HM", "")
    routes = {r.submission_id: (r.app_name, r.branch) for r in submission_app_routing(spark, base).collect()}
    assert routes == {"S1": ("fieldkit", "survey"), "S2": ("learnhub", "integrated"),
                      "S3": ("other", "dropped"), "S4": (" fieldkit", "dropped")}


def test_missing_app_defaults_to_survey_app(spark, tables):
    base = tables(observation_submissions=[observation("S1", {}, app=None)])
    assert [(r.app_name, r.branch) for r in submission_app_routing(spark, base).collect()] == [("fieldkit", "survey")]


def test_timestamp_formats(spark):
    from pyspark.sql import functions as F
    from fieldfacts.functions.formats import iso_micros, iso_seconds
    ts = dt.datetime(2021, 3, 4, 5, 6, 7, 120000, tzinfo=dt.timezone.utc)
    whole = dt.datetime(2021, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (whole,)], "t timestamp")
    got = [(r.a, r.b) for r in df.select(iso_micros(F.col("t")).alias("a"), iso_seconds(F.col("t")).alias("b")).collect()]
    assert got == [("2021-03-04T05:06:07.120000Z", "2021-03-04T05:06:07.000Z"),
                   ("2021-03-04T05:06:07Z", "2021-03-04T05:06:07.000Z")]


def test_wide_table_projects_to_the_narrow_one(spark, sf001):
    from fieldfacts.plans.projects import project_fact_table
    narrow = project_facts(spark, sf001)
    wide = project_fact_table(spark, sf001).select(*narrow.columns).distinct()
    assert sorted(map(tuple, narrow.collect()), key=repr) == sorted(map(tuple, wide.collect()), key=repr)
    assert len(project_fact_table(spark, sf001).columns) == 49
