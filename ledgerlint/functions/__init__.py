"""Reusable column expressions."""

from ledgerlint.functions.text import (fold_key, header_norm, is_blank, lenient_double, strip_keep_null,
                                       strip_text)

__all__ = ["fold_key", "header_norm", "is_blank", "lenient_double", "strip_keep_null", "strip_text"]
