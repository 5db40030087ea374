"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def has_visible_text(c: Column) -> Column:
    """True when the text holds a character that is not Unicode whitespace."""
    return F.coalesce(c.rlike(f"[^{WHITESPACE}]"), F.lit(False))


def category_label(english_name: Column) -> Column:
    """Display label: underscores to spaces, each word capitalised.

    ``initcap`` upper-cases the first letter of each space-separated word and
    lower-cases the rest; a blank name becomes ``Unknown``.
    """
    label = F.initcap(F.replace(english_name, F.lit("_"), F.lit(" ")))
    return F.when(strip_text(label) == F.lit(""), F.lit("Unknown")).otherwise(label)
