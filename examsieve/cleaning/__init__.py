"""Ordered cleaning rules, the run that applies them, and audit reports of removed records."""

from examsieve.cleaning.lookups import Lookups
from examsieve.cleaning.run import CleaningRun, EmptyInputError
from examsieve.cleaning.settings import PRESETS, PROJECT, CleaningSettings
from examsieve.cleaning.tagging import omit, recode_omitted, tag

__all__ = [
    "PRESETS",
    "PROJECT",
    "CleaningRun",
    "CleaningSettings",
    "EmptyInputError",
    "Lookups",
    "omit",
    "recode_omitted",
    "tag",
]
