"""Text expressions: report titles, headers, file names, maker names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Java regular expressions run with ``(?U)`` so that ``\\s`` and ``\\b`` cover
Unicode white space such as the no-break space (U+00A0).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from regmarket import defaults

NBSP = "\u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` only drops spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def office_pattern(state: str) -> str:
    """Pattern for the office label: after the first whole word 'of', up to ', <state>'."""
    return r"(?iU)\bof\s+(.+?)\s*,\s*" + re.escape(state)


def office_from_title(title, state: str) -> Column:
    """Office label parsed from a report title, stripped; ``UNKNOWN`` when absent.

    Case is ignored for both 'of' and the state; a title of another state's
    office therefore gives ``UNKNOWN``.
    """
    t = _col(title)
    pattern = office_pattern(state)
    return (F.when(t.rlike(pattern), strip_unicode(F.regexp_extract(t, pattern, 1)))
            .otherwise(F.lit(defaults.UNKNOWN)))


PERIOD_PATTERN = r"(?U)\(([A-Za-z]+)[,\s]+(\d{4})\)"


def period_from_title(title) -> tuple[Column, Column]:
    """(month, year) text from the first '(letters, four digits)' group of a title.

    The month is upper-cased but not validated; both are ``UNKNOWN`` when the
    title holds no such group.
    """
    t = _col(title)
    found = t.rlike(PERIOD_PATTERN)
    month = F.when(found, F.upper(F.regexp_extract(t, PERIOD_PATTERN, 1))).otherwise(F.lit(defaults.UNKNOWN))
    year = F.when(found, F.regexp_extract(t, PERIOD_PATTERN, 2)).otherwise(F.lit(defaults.UNKNOWN))
    return month, year


def clean_header(c) -> Column:
    """A fuel header with every U+00A0 deleted, then outer white space stripped."""
    return strip_unicode(F.regexp_replace(_col(c), NBSP, ""))


def file_name_from_title(title, forbidden: str = defaults.FORBIDDEN_FILE_NAME_CHARS,
                         extension: str = ".xlsx") -> Column:
    """Canonical report file name: the title without forbidden characters, plus the extension."""
    return F.concat(F.translate(_col(title), forbidden, ""), F.lit(extension))


def last_path_segment(path) -> Column:
    """The file name part of a path or URL."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def normalise_name(c) -> Column:
    """A maker name trimmed of Unicode white space and upper-cased, for loose matching."""
    return F.upper(strip_unicode(c))
