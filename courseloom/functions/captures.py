"""Classify page captures as usable or failed based on their `status` and `html` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courseloom.functions.text import is_blank

GOOD = "good"
HTTP_ERROR = "http_error"
NO_RESPONSE = "no_response"
BLANK = "blank"

# Sort key for the captures of a URL. Arrival order never affects the result.
CAPTURE_ORDER = ("fetched_at", "capture_id")


def capture_outcome() -> Column:
    """Classify the fetch outcome. A null status is not a failure, since browsers don't report one."""
    html = F.col("html")
    return (
        F.when(F.col("status") >= 400, HTTP_ERROR)
        .when(html.isNull(), NO_RESPONSE)
        .when(
            html.contains("<"), GOOD
        )  # Fast path: classifies nearly every page without decoding it
        .when(is_blank(html), BLANK)
        .otherwise(GOOD)
    )


def is_good_capture() -> Column:
    return capture_outcome() == GOOD
