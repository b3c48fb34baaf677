"""Detect licences and licence notices by matching marked-up templates.

The scan is a single pass with no shuffle. A template's automaton runs only on texts that contain
all of its required words, so most texts only incur the cost of tokenisation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, sort_array

from examsieve.llm.execution import with_row_results
from examsieve.llm.rows import to_utf8_bytes
from examsieve.llm.templates import Template, split_words

# Phrases that identify a licence anywhere in a text, keyed by label.
KEY_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
KEY_PHRASE = "key phrase"

_LICENSE = "<<var;name=spelling;match=license|licence>>"
_GNU = (
    f"General Public {_LICENSE} <<beginOptional>>as published by the Free Software Foundation"
    "<<endOptional>> <<beginOptional>>either<<endOptional>>"
)
_CC_PREFIX = "<<var;name=family;match=CC BY|Creative Commons Attribution>>"
_CC_SUFFIX = "<<var;name=version;match=1.0|2.0|2.5|3.0|4.0|license|licence>>"
_SPDX = "SPDX-License-Identifier:"

# Common short-form licence notices, as (label, markup) pairs.
NOTICES = (
    ("mit", f"under <<beginOptional>>the terms of<<endOptional>> the MIT {_LICENSE}"),
    ("mit", f"{_SPDX} MIT"),
    ("apache-2", f"Apache {_LICENSE} <<var;name=version;match=version 2.0|v2.0|2.0>>"),
    ("apache-2", f"{_SPDX} Apache-2.0"),
    ("gpl-2", f"GNU {_GNU} <<var;name=version;match=version 2|v2>>"),
    ("gpl-2", f"{_SPDX} GPL-2.0"),
    ("gpl-3", f"GNU {_GNU} <<var;name=version;match=version 3|v3>>"),
    ("gpl-3", f"{_SPDX} GPL-3.0"),
    ("lgpl-2.1", f"GNU Lesser {_GNU} <<var;name=version;match=version 2.1|v2.1>>"),
    ("lgpl-3", f"GNU Lesser {_GNU} <<var;name=version;match=version 3|v3>>"),
    ("agpl-3", f"GNU Affero {_GNU} <<var;name=version;match=version 3|v3>>"),
    (
        "mpl-2",
        f"Mozilla Public {_LICENSE} <<var;name=version;match=version 2.0|v. 2.0|v2.0|2.0>>",
    ),
    ("bsd-2-clause", f"{_SPDX} BSD-2-Clause"),
    ("bsd-3-clause", f"{_SPDX} BSD-3-Clause"),
    ("cc-by", f"{_CC_PREFIX} {_CC_SUFFIX}"),
    (
        "cc-by-sa",
        f"{_CC_PREFIX} <<var;name=terms;match=SA|ShareAlike|Share Alike>> {_CC_SUFFIX}",
    ),
    (
        "cc-by-nd",
        f"{_CC_PREFIX} <<var;name=terms;match=ND|NoDerivatives|NoDerivs>> {_CC_SUFFIX}",
    ),
    ("cc-by-nc", f"{_CC_PREFIX} <<var;name=terms;match=NonCommercial|Non-Commercial>>"),
    ("cc0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    ("all-rights-reserved", "All rights reserved"),
)

_RESULT_SCHEMA = (
    "n_words long, score double, "
    "matches array<struct<first_word: long, n_words: long, label: string, template: string>>"
)


def load_standard_templates() -> list[Template]:
    """Load the templates for key phrases, notices and the full texts in ``license_templates``."""
    folder = resources.files(__package__) / "license_templates"
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in folder.iterdir()
    }
    entries_by_kind = {
        KEY_PHRASE: KEY_PHRASES.items(),
        "notice": NOTICES,
        "full text": sorted(texts.items()),
    }
    return [
        Template(kind, *entry)
        for kind, entries in entries_by_kind.items()
        for entry in entries
    ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, text: str = "text"
) -> DataFrame:
    """Match each full text against ``templates`` (default: the standard set) and add the results.

    ``matches`` lists every matched span with its ``first_word`` (0-based), ``n_words``, ``label``
    and ``template`` name. ``n_words`` is the text's word count, and ``score`` is the fraction of
    words covered by a match: near 1 for a licence file, and low for a page with a notice.

    A null text is treated as empty: no words, no matches and score 0. Returns one row per input
    row, and output columns overwrite input columns of the same name.
    """
    templates = load_standard_templates() if templates is None else list(templates)
    return with_row_results(
        docs, to_utf8_bytes(text), _RESULT_SCHEMA, lambda: _make_scanner(templates)
    )


def concat_labels(matches: Column) -> Column:
    """Return the distinct labels in ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def _make_scanner(templates: Sequence[Template]) -> Callable[[bytes], tuple]:
    keywords = set().union(*(template.telling_words() for template in templates))

    def scan(text: bytes) -> tuple:
        words = split_words(text)
        found_keywords = keywords.intersection(words)
        matches = sorted(
            (start, length, template.label, template.name)
            for template in templates
            if template.may_match(found_keywords)
            for start, length in template.find(words)
        )
        n_covered = max_end = 0
        for start, length, *_ in matches:
            n_covered += max(0, start + length - max(start, max_end))
            max_end = max(max_end, start + length)
        return len(words), n_covered / max(1, len(words)), matches

    return scan
