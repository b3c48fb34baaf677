"""Column name conversion between the naming conventions of source systems and reports."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame


def snake_case(name: str) -> str:
    """Convert a name like ``'contentItemId'`` or ``'Content item-id'`` to ``'content_item_id'``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", name)
    return "_".join(re.findall(r"[^\W_]+", spaced)).lower()


def camel_case(name: str) -> str:
    """Convert a name like ``'content_item_id'`` to ``'contentItemId'``."""
    first, *rest = snake_case(name).split("_")
    return first + "".join(word.capitalize() for word in rest)


NAME_STYLES = {"unchanged": str, "snake": snake_case, "camel": camel_case}


def conform_columns(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    replacements: Mapping[str, str] | None = None,
    style: str = "unchanged",
) -> DataFrame:
    """Rename columns by exact ``renames``, then substring ``replacements``, then case ``style``."""

    def conform_name(name: str) -> str:
        name = (renames or {}).get(name, name)
        for substring, replacement in (replacements or {}).items():
            name = name.replace(substring, replacement)
        return NAME_STYLES[style](name)

    new_names = [conform_name(name) for name in df.columns]
    if len(set(new_names)) < len(new_names):
        raise ValueError(f"Renaming would give two columns one name: {new_names}")
    return df.toDF(*new_names)
