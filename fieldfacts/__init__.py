"""fieldfacts: Spark jobs that turn nested education field documents into flat fact tables.

Observation and survey submissions, improvement projects and their lookup catalogs
arrive as nested document exports. The jobs here flatten them into analysis-ready
rows (answers, evidence files, project tasks, submission status), enrich them with
user, role, place and rubric context, and publish them as tables or JSON streams.

Layout:
    sources    declared schemas, table readers and sinks
    functions  column expressions (Column -> Column)
    operators  reusable DataFrame -> DataFrame steps
    plans      the jobs, one function per published result
    streaming  Structured Streaming versions of the notification-driven jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
