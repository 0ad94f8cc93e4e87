"""Templates for paths and topic names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit

_PLACEHOLDER = re.compile(r"\{(\w+)(?:\|([^{}]*))?\}")


def render_template(template: str, **values: Column) -> Column:
    """Substitute column values for a template's ``{name}`` and ``{name|default}`` placeholders.

    Values are inserted literally, even if they look like placeholders. The default is used if a value is null or not
    provided. A placeholder with neither a value nor a default raises ``ValueError``.
    """
    parts, position = [], 0
    for placeholder in _PLACEHOLDER.finditer(template):
        name, default = placeholder.groups()
        if name not in values and default is None:
            raise ValueError(
                f"Template {template!r} has neither a value nor a default for {name!r}"
            )
        value = values[name].cast("string") if name in values else lit(None)
        parts += [
            lit(template[position : placeholder.start()]),
            coalesce(value, lit(default)),
        ]
        position = placeholder.end()
    return concat(*parts, lit(template[position:]))


def template_pattern(template: str) -> str:
    """Build a regular expression that matches any name rendered from the template."""
    literals = _PLACEHOLDER.split(template)[:: _PLACEHOLDER.groups + 1]
    return ".*".join(map(re.escape, literals))
