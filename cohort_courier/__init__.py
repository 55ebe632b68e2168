"""Prepare, validate and deliver de-identified OMOP cohort submissions with Apache Spark."""

from cohort_courier.errors import (
    CourierError,
    DeliveryError,
    SchemaError,
    SettingsError,
)
from cohort_courier.settings import Settings, load_settings

__all__ = [
    "CourierError",
    "DeliveryError",
    "SchemaError",
    "Settings",
    "SettingsError",
    "load_settings",
]
