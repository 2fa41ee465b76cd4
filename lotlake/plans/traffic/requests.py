"""Shared constants and column expressions for traffic reports. Visitors are identified by IP."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlake.feeds.web_logs import STATUS_CATEGORIES

# Checkout funnel pages.
LISTING_PREFIX = "/listing/"
CART = "/cart"
CHECKOUT = "/checkout"
ORDER_CONFIRMED = "/checkout/confirm"


def page() -> Column:
    """Return the endpoint without its query string."""
    return F.substring_index("endpoint", "?", 1).alias("page")


def is_client_error() -> Column:
    """Check whether the status code is 4xx."""
    return F.col("status").between(*STATUS_CATEGORIES["Client Error"])


def is_server_error() -> Column:
    """Check whether the status code is 5xx."""
    return F.col("status").between(*STATUS_CATEGORIES["Server Error"])


def is_error() -> Column:
    """Check whether the status code is a client or server error."""
    return is_client_error() | is_server_error()


def is_success_or_redirect() -> Column:
    """Check whether the request succeeded or was redirected (status code below 400)."""
    return F.col("status") < 400
