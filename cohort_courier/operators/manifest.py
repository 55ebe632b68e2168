"""The one-row manifest that tells the receiver who sent a submission, when, and how it was screened."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cohort_courier.functions.times import timestamp_from_date_and_seconds
from cohort_courier.settings import Schedule, Site


def build_manifest(pre_cohort: DataFrame, site: Site, schedule: Schedule) -> DataFrame:
    """Build a manifest with exactly one row. If `pre_cohort` has conflicting versions, the maximum is used."""

    def start_of_day(day: date) -> Column:
        return expr(timestamp_from_date_and_seconds(f"DATE '{day}'"))

    # Field names and order must match the receiver's schema.
    fields = {
        "SITE_ABBREV": site.abbreviation,
        "SITE_NAME": site.name,
        "CONTACT_NAME": site.contact_name,
        "CONTACT_EMAIL": site.contact_email,
        "CDM_NAME": site.cdm_name,
        "CDM_VERSION": site.cdm_version,
        "VOCABULARY_VERSION": F.max("vocabulary_version"),
        f"{site.phenotype_column_prefix}PHENOTYPE_YN": "Y",
        f"{site.phenotype_column_prefix}PHENOTYPE_VERSION": F.max("phenotype_version"),
        "SHIFT_DATE_YN": "Y" if site.dates_shifted else "N",
        "MAX_NUM_SHIFT_DAYS": site.max_shift_days,
        "RUN_DATE": start_of_day(schedule.run_date),
        "UPDATE_DATE": start_of_day(schedule.update_date),
        "NEXT_SUBMISSION_DATE": start_of_day(schedule.next_submission_date),
    }
    return pre_cohort.agg(*(lit(value).alias(name) for name, value in fields.items()))
