"""Properties: project fan-out size, evidence counts adding up, and results that do not
depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import profile
from compare import normalized
from fieldfacts.plans.projects import project_facts
from fieldfacts.plans.reports import submission_time_to_complete
from test_projects_and_status import project, task

shapes = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3)), max_size=3)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(categories=st.integers(0, 2), task_shapes=shapes)
def test_project_row_count_formula(spark, tables, categories, task_shapes):
    tasks = [task(f"t{i}", attachments=[{"sourcePath": f"a{i}{j}"} for j in range(a)] or None,
                  children=[{"_id": f"s{i}{j}"} for j in range(c)] or None)
             for i, (a, c) in enumerate(task_shapes)]
    cats = [{"name": f"c{i}"} for i in range(categories)] or None
    base = tables(projects=[project("P", categories=cats, tasks=tasks or None)],
                  user_profiles=[profile("U1", school="x")])
    per_task = sum(max(1, a) * max(1, c) for a, c in task_shapes)
    assert project_facts(spark, base).count() == max(1, categories) * max(1, per_task)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ["3", "17"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append([normalized(map(tuple, job(spark, sf001).collect()))
                         for job in (project_facts, submission_time_to_complete)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]
