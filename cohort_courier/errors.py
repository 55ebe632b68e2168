"""Exceptions for errors that a site can fix itself. Messages never contain patient data."""


class CourierError(Exception):
    """Base class for the library's exceptions."""


class SettingsError(CourierError):
    """A setting is missing, unknown or out of range."""


class SchemaError(CourierError):
    """A table is missing, lacks a required column, or has a column that cannot be written to a delimited file."""


class DeliveryError(CourierError):
    """A completed or planned delivery does not meet the receiver's requirements."""
