"""Column expressions shared by the operators (all JVM-side built-ins)."""

from marketlens.functions.parse import (day_span, month_key,
                                        parse_money, parse_timestamp,
                                        parse_truncated_int)
from marketlens.functions.text import category_label, strip_text

__all__ = ["category_label", "day_span", "month_key",
           "parse_money", "parse_timestamp", "parse_truncated_int",
           "strip_text"]
