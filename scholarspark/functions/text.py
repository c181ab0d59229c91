"""Text cleaning expressions for delimited export and search.

All functions return native Column expressions, so they run inside whole-stage code
generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarspark.functions._col import ColumnOrName, as_col

# Unicode white space (Java's White_Space property, non-breaking spaces included).
UNICODE_SPACE = r"(?U)\s"

# Cleaning profiles: each export target tolerates different characters.
#   basic        delete " and backslash
#   wos          delete " and backslash; tab becomes a space
#   openalex     delete LF, CR, backspace; tab becomes a space; trim outer Unicode space
#   patent_text  tab becomes " t"; delete LF; delete "
#   patent_2020  tab becomes " t"; delete LF, backslash and "
#   patent_name  delete "
#   patent_org   delete LF; " becomes ,
#   class_title  delete tab
PROFILES = (
    "basic",
    "wos",
    "openalex",
    "patent_text",
    "patent_2020",
    "patent_name",
    "patent_org",
    "class_title",
)


def clean_text(col: ColumnOrName, profile: str = "basic") -> Column:
    """Make one text column safe for a delimited export, by named profile."""
    c = as_col(col)
    if profile == "basic":
        return F.translate(c, '"\\', "")
    if profile == "wos":
        return F.translate(c, '\t"\\', " ")
    if profile == "openalex":
        spaced = F.translate(c, "\t\n\r\b", " ")
        return trim_unicode(spaced)
    if profile == "patent_text":
        return F.translate(F.replace(c, F.lit("\t"), F.lit(" t")), '\n"', "")
    if profile == "patent_2020":
        return F.translate(F.replace(c, F.lit("\t"), F.lit(" t")), '\n\\"', "")
    if profile == "patent_name":
        return F.translate(c, '"', "")
    if profile == "patent_org":
        return F.translate(c, '"\n', ",")
    if profile == "class_title":
        return F.translate(c, "\t", "")
    raise ValueError(f"unknown cleaning profile {profile!r}; expected one of {PROFILES}")


def trim_unicode(col: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode white space, non-breaking spaces included."""
    return F.regexp_replace(as_col(col), r"(?U)^\s+|\s+$", "")


def squeeze_space(col: ColumnOrName) -> Column:
    """Collapse runs of Unicode white space to one space and trim the ends."""
    return trim_unicode(F.regexp_replace(as_col(col), r"(?U)\s+", " "))


def strip_control_chars(col: ColumnOrName) -> Column:
    """Delete every character of Unicode category Cc (U+0000-U+001F, U+007F-U+009F)."""
    return F.regexp_replace(as_col(col), r"\p{Cc}", "")


def fold_case(col: ColumnOrName, to: str = "lower") -> Column:
    """Lower-case (search names) or upper-case (patent ids); null stays null."""
    c = as_col(col)
    if to == "lower":
        return F.lower(c)
    if to == "upper":
        return F.upper(c)
    raise ValueError("to must be 'lower' or 'upper'")


def utf8_length(col: ColumnOrName) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(as_col(col))
