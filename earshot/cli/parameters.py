"""Parsing of query parameters passed on the command line as ``name=value``, where the value is YAML."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import get_args, get_origin, get_type_hints

import yaml


def parse_parameters(query: Callable, settings: Iterable[str]) -> dict[str, object]:
    """Parse each value using the query's type hints. On an unknown name, exit with a list of the valid ones."""
    param_types = {
        name: hint
        for name, hint in get_type_hints(query).items()
        if name not in ("spark", "data_dir", "return")
    }
    raw_values = {
        name: value
        for name, _, value in (setting.partition("=") for setting in settings)
    }
    if unknown := sorted(set(raw_values) - set(param_types)):
        raise SystemExit(
            f"Unknown parameters {unknown}; {query.__name__} takes {list(param_types)}"
        )
    return {
        name: _cast_value(yaml.safe_load(value), param_types[name])
        for name, value in raw_values.items()
    }


def _cast_value(value: object, target_type: type) -> object:
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        return target_type(
            **{
                name: _cast_value(item, field_types.get(name))
                for name, item in value.items()
            }
        )
    if get_origin(target_type) is Mapping:
        return {
            key: _cast_value(item, get_args(target_type)[1])
            for key, item in value.items()
        }
    if get_origin(target_type) in (Sequence, tuple):
        return tuple(
            _cast_value(item, get_args(target_type)[0])
            for item in (value if isinstance(value, list) else [value])
        )
    if target_type is str and not isinstance(value, str):
        raise SystemExit(f"YAML reads {value!r} as no text; put it in quotes")
    return value
