"""Example settings for a fictional site, used as defaults when a job is called without settings.

`site.toml` is the complete base configuration; every other file is an overlay that demonstrates one feature.
None sets an output folder, so running a job with them cannot affect a real delivery.
"""

import secrets
from importlib.resources import files

from cohort_courier.settings import Settings, load_settings


def _load_site_settings(*overlays: str) -> Settings:
    return load_settings(
        *(files(__name__) / f"{name}.toml" for name in ("site", *overlays))
    )


SITE = _load_site_settings()
ACTIVITY_TEMPLATE = _load_site_settings("activity_template")
ADDED_TABLES = _load_site_settings("added_tables")
ALL_TABLES = _load_site_settings("all_tables")
CONNECTOR = _load_site_settings("connector")
CORE_TABLES = _load_site_settings("core_tables")
# Generate a random secret per process to avoid publishing one with the package.
DATE_SHIFT = _load_site_settings("date_shift").changed(
    "date_shift", secret_variable=None, secret=secrets.token_hex()
)
EVENTS_AND_NOTES = _load_site_settings("events_only", "notes")
EVENTS_ONLY = _load_site_settings("events_only")
FREE_TEXT = _load_site_settings("notes", "free_text")
LENIENT_TIMES = _load_site_settings("lenient_times")
NOTES = _load_site_settings("notes")
NOTE_TERMS = _load_site_settings("notes", "note_terms")
REHEARSAL = _load_site_settings("without_manifest")
SHIFTED_UPSTREAM = _load_site_settings("shifted_upstream")
SINGLE_FILES = _load_site_settings("single_files")
SMALL_FILES = _load_site_settings("small_files")
STUDY = _load_site_settings("all_tables", "study")
TRIAL = _load_site_settings("trial", "without_manifest")
VERBATIM_NOTES = _load_site_settings("verbatim_notes")
WARD_STAYS = _load_site_settings("ward_stays")
WITHHOLDING = _load_site_settings("withholding_tables", "without_manifest")
