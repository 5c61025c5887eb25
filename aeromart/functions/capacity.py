"""Column expressions that map queue positions to departures and seat numbers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.functions.text import encode_labels
from aeromart.rules import CABIN_SEATS


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, avoiding the cast to double that `/` performs."""
    return F.call_function("div", dividend, F.lit(divisor))


def cabin_seats(
    travel_class: Column, seats_by_class: Mapping[str, int] = CABIN_SEATS
) -> Column:
    """Return the cabin's seat capacity per departure, or null for an unknown travel class."""
    return encode_labels(travel_class, seats_by_class)


def capacity_bucket(position: Column, capacity: Column) -> Column:
    """Return the 1-based departure number for a queue position, given `capacity` seats per departure."""
    return integer_divide(position - 1, capacity) + 1


def seat_number(position: Column, capacity: Column) -> Column:
    """Return the 1-based seat number for a queue position within its departure."""
    return ((position - 1) % capacity + 1).cast("int")
