"""YAML loading and validation helpers, with errors that identify the missing key and its location."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import yaml


class SpecError(ValueError):
    """Raised when a spec is incomplete, inconsistent or incompatible with its data."""


def load_yaml(text: str) -> Any:
    """Parse YAML text into plain Python objects."""
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise SpecError(f"not valid YAML: {error}") from error


def required(entry: Any, key: str, context: str, expected_type: type = str) -> Any:
    """Return the value of a required ``key``, validating that it is an instance of ``expected_type``."""
    if not isinstance(entry, dict) or not isinstance(entry.get(key), expected_type):
        raise SpecError(f"{context} needs {key!r} as a {expected_type.__name__}")
    return entry[key]


def get_optional(
    entry: Mapping[str, Any], key: str, context: str, expected_type: type
) -> Any:
    """Like :func:`required`, but return an empty ``expected_type`` if ``key`` is missing or null."""
    return (
        expected_type()
        if entry.get(key) is None
        else required(entry, key, context, expected_type)
    )
