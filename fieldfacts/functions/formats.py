"""Time formats, app names and flag texts as the published tables spell them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# App name used when a submission does not say which app produced it.
DEFAULT_APP = "fieldkit"
# App names of the two routed branches of the status table.
SURVEY_APP = "fieldkit"
INTEGRATED_APP = "learnhub"


def iso_seconds(ts: Column) -> Column:
    """Batch format: whole seconds followed by a literal ``.000Z`` (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'.000Z'")


def iso_micros(ts: Column) -> Column:
    """Stream format: seconds, then ``.ffffff`` only when the fraction is not zero, then ``Z``."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(
        frac == "000000", F.concat(whole, F.lit("Z"))).otherwise(
        F.concat(whole, F.lit("."), frac, F.lit("Z")))


def app_name(app_information: Column, default: str = DEFAULT_APP) -> Column:
    """Lower-cased app name; ``default`` when the app is not named. Never trimmed."""
    return F.coalesce(F.lower(app_information.getField("appName")), F.lit(default))


def flag_text(flag: Column) -> Column:
    """Boolean as the text ``'true'``/``'false'``; a missing flag is false."""
    return F.when(F.coalesce(flag, F.lit(False)), F.lit("true")).otherwise(F.lit("false"))


def solution_type() -> Column:
    """Whether an observation submission is reported by rubric, from its two flags."""
    return F.when(F.col("isRubricDriven") & F.col("criteriaLevelReport"), F.lit("observation_with_rubric")) \
            .otherwise(F.lit("observation_with_out_rubric"))


def squeeze_lower(text: Column) -> Column:
    """Lower-case and drop all white space, for status spellings such as ' Completed '."""
    return F.regexp_replace(F.lower(text), r"\s+", "")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's UTC month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def unpadded_day_label(ts: Column) -> Column:
    """Four-digit year, two-digit month and unpadded day joined by '-'."""
    return F.concat_ws("-", F.date_format(ts, "yyyy"), F.date_format(ts, "MM"),
                       F.date_format(ts, "d"))
