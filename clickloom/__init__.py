"""Migrate raw clickstream tables with schema drift into one standard event table using Spark."""

from clickloom.plans.migration import Migration
from clickloom.plans.runner import run_migration
from clickloom.presets import DEFAULTS
from clickloom.settings import (
    Context,
    Field,
    Layout,
    Settings,
    SourceSelection,
    TimeRange,
)

__all__ = [
    "DEFAULTS",
    "Context",
    "Field",
    "Layout",
    "Migration",
    "Settings",
    "SourceSelection",
    "TimeRange",
    "run_migration",
]
