"""Reading settings and job options written in TOML; `examples/settings.toml` shows every section."""

import tomllib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import is_dataclass
from datetime import UTC, date, datetime, time
from pathlib import Path
from typing import get_args, get_origin, get_type_hints

from clickloom.presets import DEFAULTS
from clickloom.settings import (
    Context,
    Field,
    Layout,
    Settings,
    SourceSelection,
    TimeRange,
)

_SECTIONS = {"layout": Layout, "sources": SourceSelection, "time_range": TimeRange}


def load_settings(path: str | Path) -> Settings:
    """Load a TOML file and merge it over the defaults. Fields and contexts override those with the same name.

    `without_contexts` removes default contexts. The system clock is used unless the file sets `clock`.
    """
    config = _normalized(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    try:
        fields = _fields(
            config.pop("fields", {}),
            {field.name: field.data_type for field in DEFAULTS.fields},
        )
        contexts = [
            Context(name, **(entry | {"fields": _fields(entry.get("fields", {}), {})}))
            for name, entry in config.pop("contexts", {}).items()
        ]
        excluded_contexts = set(
            map(DEFAULTS.context, config.pop("without_contexts", ()))
        )
        base_settings = DEFAULTS.changed(
            contexts=tuple(
                context
                for context in DEFAULTS.contexts
                if context not in excluded_contexts
            ),
            clock=None,
        )
        sections = {
            name: section_cls(**config.pop(name))
            for name, section_cls in _SECTIONS.items()
            if name in config
        }
        return (
            base_settings.with_fields(*fields)
            .with_contexts(*contexts)
            .changed(**sections, **config)
        )
    except (KeyError, TypeError) as error:
        raise ValueError(f"{path} has a missing or unknown entry: {error}") from error


def parse_job_options(job: Callable, assignments: Iterable[str]) -> dict:
    """Parse assignments such as `window = {start = 2025-01-01, end = 2025-01-08}` into keyword arguments for a job.

    An argument of type `Settings` is given as the path to a settings file.
    """
    type_hints = get_type_hints(job)
    options = _normalized(tomllib.loads("\n".join(assignments)))
    if unknown_options := options.keys() - type_hints.keys():
        raise ValueError(
            f"{job.__name__} has no option named {sorted(unknown_options)}"
        )
    return {
        name: _coerce_type(value, type_hints[name]) for name, value in options.items()
    }


def _coerce_type(value, target_type: type):
    if Settings in (target_type, *get_args(target_type)):
        return load_settings(value)
    if is_dataclass(target_type):
        return target_type(**value)
    if get_origin(target_type) is Mapping:
        key_type, item_type = get_args(target_type)
        return {
            key_type(key): _coerce_type(item, item_type) for key, item in value.items()
        }
    return value.date() if target_type is date else value


def _fields(entries: Mapping, default_types: Mapping[str, str]) -> tuple[Field, ...]:
    """Parse field entries: a raw column name, a list of names, or a TOML table with `aliases` and optional `type`."""
    fields = []
    for name, entry in entries.items():
        field_spec = entry if isinstance(entry, dict) else {"aliases": entry}
        aliases = field_spec["aliases"]
        data_type = field_spec.get("type", default_types.get(name, "string"))
        fields.append(
            Field(name, (aliases,) if isinstance(aliases, str) else aliases, data_type)
        )
    return tuple(fields)


def _normalized(value):
    """Recursively convert lists to tuples, and dates and datetimes to naive UTC datetimes."""
    if isinstance(value, dict):
        return {key: _normalized(item) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(map(_normalized, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return datetime.combine(value, time.min) if isinstance(value, date) else value
