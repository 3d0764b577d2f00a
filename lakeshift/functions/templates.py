"""Prompt templates with named ``{placeholders}``, rendered as column expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A placeholder: a name without braces between one pair of braces.
PLACEHOLDER = r"\{([^{}]*)\}"


def placeholders(template: str) -> list[str]:
    """Placeholder names of ``template`` in order of appearance."""
    return re.findall(PLACEHOLDER, template)


def render_template(template: str | Column, values: Mapping[str, Column]) -> Column:
    """Fill a template: for each placeholder in template order whose name is known, replace
    every ``{name}`` in the current text (values already inserted included) by its value;
    unknown placeholders stay. Finally ``{{`` becomes ``{`` and ``}}`` becomes ``}``.

    A literal template is unrolled into a fixed chain of replacements while the plan is built;
    a template held in a column is folded per row with ``aggregate``.
    """
    if isinstance(template, str):
        text = F.lit(template)
        for name in placeholders(template):
            if name in values:
                text = F.replace(text, F.lit("{" + name + "}"), values[name])
    else:
        pairs = []
        for k, v in values.items():
            pairs += [F.lit(k), v]
        lookup = F.create_map(*pairs)
        names = F.regexp_extract_all(template, F.lit(PLACEHOLDER), 1)
        text = F.aggregate(names, template, lambda acc, n: F.when(
            F.map_contains_key(lookup, n),
            F.replace(acc, F.concat(F.lit("{"), n, F.lit("}")), F.element_at(lookup, n)))
            .otherwise(acc))
    text = F.replace(text, F.lit("{{"), F.lit("{"))
    return F.replace(text, F.lit("}}"), F.lit("}"))
