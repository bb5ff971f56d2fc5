"""Text defaults and previews."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

from skytally.functions.columns import ColumnOrName, as_column

# Placeholder stored when an aircraft reports no callsign.
UNKNOWN_CALLSIGN = "UNKNOWN"

# Number of characters of an unparseable response shown alongside its rejection reason.
PREVIEW_LENGTH = 300


def default_callsign(callsign: ColumnOrName) -> Column:
    """Replace a null or empty callsign with the default. Whitespace-only values are kept as is."""
    callsign = as_column(callsign)
    return when(callsign != "", callsign).otherwise(UNKNOWN_CALLSIGN)


def body_preview(body: ColumnOrName, length: int = PREVIEW_LENGTH) -> Column:
    """Return the first `length` characters of a response body for debugging."""
    return substring(body, 1, length)
