"""Parameters of the Norvana deployment, used as the defaults of the jobs in ``plans``.

Every job takes these as keyword arguments, so another state or focus list
needs no code change.
"""

import datetime as dt

# State whose offices the reports cover; titles of other states' offices
# parse to an unknown office.
STATE = "Norvana"

# Maker followed by the headline figures.
FOCUS_BRAND = "KESTREL MOTORS"

# Makers shown on their own in the per-office mix; all others are 'Others'.
FOCUS_MAKERS = ("KESTREL MOTORS", "ORBIS AUTO", "MERIDIAN MOTOR INDIA LTD")

# Months the downloader requests: July 2025 to June 2026.
REQUESTED_MONTHS = ((2025, 7), (2026, 6))

# Years shown in the page's raw-data table until the reader chooses others.
RAW_DATA_YEARS = (2025,)

# Periods compared by the market-share shift: January to September of two years.
SHIFT_PERIOD_A = ("2024-01-01", "2024-09-30")
SHIFT_PERIOD_B = ("2025-01-01", "2025-09-30")

# Months compared between reports and the registration feed.
RECONCILE_FROM = (2026, 1)
RECONCILE_TO = (2026, 6)

# First month of the EV-share trend's x axis.
TREND_ORIGIN_YEAR = 2024

# Ranges of months, first and last, that the stored summaries of the feed are asked about.
SUMMARY_RANGES = ((dt.date(2026, 1, 1), dt.date(2026, 3, 1)), (dt.date(2026, 4, 1), dt.date(2026, 6, 1)),
                  (dt.date(2026, 1, 1), dt.date(2026, 8, 1)))

# Last month of the market history, which forecasts are held against.
LAST_MONTH = dt.date(2026, 6, 1)
