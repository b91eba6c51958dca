"""Column expressions shared by the operators."""

from tessera.functions.text import (
    clean_label,
    code_as_int,
    code_before_colon,
    label_after_colon,
    norm_label,
    norm_name,
    title_case,
    trim_spaces,
    words,
)

__all__ = [
    "clean_label", "code_as_int", "code_before_colon", "label_after_colon", "norm_label",
    "norm_name", "title_case", "trim_spaces", "words",
]
