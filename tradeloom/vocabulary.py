"""Constants for the labels and codes used in the published reports and the audit log."""

# Labels of report lines that are not countries: the file's total and the miscellaneous line.
TOTAL_LABEL = "ВСЬОГО:"
MISCELLANEOUS_LABEL = "Різне"

# A report's data starts at the first row containing the total label with a leading space.
TOTAL_MARKER = " ВСЬОГО:"

# Labels excluded from the marts: the total, Eswatini and "unspecified countries".
EXCLUDED_LABELS = ("ВСЬОГО:", "ЕСВАТІНІ", "НЕВИЗНАЧЕНІ КРАЇНИ")

# Column headers of the inflation grid, January to December.
MONTH_NAMES = (
    "січень",
    "лютий",
    "березень",
    "квітень",
    "травень",
    "червень",
    "липень",
    "серпень",
    "вересень",
    "жовтень",
    "листопад",
    "грудень",
)

DOLLAR = "USD"
EURO = "EUR"

# The reporting economy in the foreign trade reports.
HOME_AREA = "national"

# Audit log statuses, and the source name prefix that distinguishes models from loaders.
SUCCESS = "SUCCESS"
ERROR = "ERROR"
WARNING = "WARNING"
MODEL_PREFIX = "dbt_"
