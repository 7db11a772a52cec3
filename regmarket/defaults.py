"""Fixed lookups of the registration domain.

Everything here is a parameter default; every job accepts its own values.
"""

# Fuel labels that the dashboard counts as electric (EV); every other label,
# NULL included, is combustion (ICE). Exact, case-sensitive text.
EV_FUELS = (
    "STRONG HYBRID EV",
    "PURE EV",
    "PLUG-IN HYBRID EV",
    "ELECTRIC(BOV)",
    "PETROL(E20)/HYBRID",
)

# The six vehicle classes the four-wheeler report is requested for.
CAR_CLASSES = (
    "MOTOR CAR",
    "MAXI CAB",
    "LUXURY CAB",
    "MOTOR CAB",
    "VINTAGE MOTOR VEHICLE",
    "LIGHT MOTOR VEHICLE",
)

# Characters that cannot appear in a Windows file name; removed from a report
# title to give the report's canonical file name.
FORBIDDEN_FILE_NAME_CHARS = '\\/*?:"<>|'

# Text that starts every report title, up to the office label (two spaces
# before "of").
TITLE_PREFIX = "Maker Wise Fuel Data  of "

# Label of the row that gathers every maker outside a focus list.
OTHERS = "Others"

# Unparsed office or period in the stored table.
UNKNOWN = "UNKNOWN"

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Full English month names, January first.
MONTH_NAMES = ("JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
               "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER")

# Layout of a report sheet: title cell row, header row and first data row
# (1-based sheet rows), and the 0-based column holding the maker.
TITLE_ROW = 1
HEADER_ROW = 4
FIRST_DATA_ROW = 5
MAKER_COLUMN = 1
