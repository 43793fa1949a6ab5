"""Column expressions for request and storage costs, in dollars."""

from pyspark.sql import Column

from lakehaul.defaults import GIB
from lakehaul.functions.columns import ColumnOrName, column

# List prices for standard object storage: per 1,000 write requests, and per GiB-month.
REQUEST_PRICE = 0.005
STORAGE_PRICE = 0.023


def request_cost(request_count: ColumnOrName, price: float = REQUEST_PRICE) -> Column:
    """Return the one-time cost of ``request_count`` write requests."""
    return column(request_count) / 1000 * price


def storage_cost(byte_count: ColumnOrName, price: float = STORAGE_PRICE) -> Column:
    """Return the monthly cost of storing ``byte_count`` bytes."""
    return column(byte_count) / GIB * price
