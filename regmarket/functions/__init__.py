"""Column -> Column expressions built only from Spark built-ins."""

from regmarket.functions.dates import (calendar_parts, date_from_parts, month_number, month_number_loose, month_start,
                                       months_since, period_date, period_label, year_number)
from regmarket.functions.fuels import fuel_class, is_ev
from regmarket.functions.numbers import coerce_count, try_share
from regmarket.functions.text import (clean_header, file_name_from_title, last_path_segment, normalise_name,
                                      office_from_title, period_from_title, strip_unicode)

__all__ = [
    "calendar_parts", "date_from_parts", "year_number", "month_number", "month_number_loose", "month_start", "months_since", "period_date",
    "period_label", "fuel_class", "is_ev", "coerce_count", "try_share", "clean_header",
    "file_name_from_title", "last_path_segment", "normalise_name", "office_from_title",
    "period_from_title", "strip_unicode",
]
