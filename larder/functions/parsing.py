"""Parsing of the raw order fields shared by every feed.

Order time arrives as ISO-8601 text with a ``T`` or a space between date and
time, an optional fraction and an optional ``Z`` or ``+hh:mm`` offset; zoneless
text is read in the session time zone, which the jobs pin to UTC.  Lines arrive
as a JSON array, or as a JSON string that itself holds the array.
"""

from pyspark.sql import Column, functions as F

from larder.schemas import ORDER_LINES

# Accepted order-time spelling: date, 'T' or space, hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_timestamp(text) -> Column:
    """ISO-8601 text to a timestamp; any other spelling, or an impossible date, gives NULL."""
    text = _col(text)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(text))


def starts_json(text, opening: str) -> Column:
    """Whether ``text`` begins with ``opening`` after the white space that JSON allows."""
    return F.ltrim(_col(text), F.lit(" \t\n\r")).startswith(opening)


def items_json_text(items) -> Column:
    """The line array as JSON text: a JSON string holding the array is unwrapped once."""
    items = _col(items)
    wrapped = F.get_json_object(F.concat(F.lit('{"v":'), items, F.lit("}")), "$.v")
    return F.when(starts_json(items, '"'), wrapped).otherwise(items)


def parse_items(items) -> Column:
    """Parsed line array (array<struct>), or NULL when the text is not a JSON array."""
    text = items_json_text(items)
    return F.when(starts_json(text, "["), F.from_json(text, ORDER_LINES))


def money(c, precision: int = 10) -> Column:
    """Round half-up to cents from the value's shortest decimal form; NULL when it does not fit."""
    return _col(c).try_cast(f"decimal({precision},2)")


def day_of_week(ts) -> Column:
    """Three-letter English day name, 'Mon'..'Sun'."""
    return F.date_format(_col(ts), "E")


def weekday_index(day) -> Column:
    """1 for 'Mon' up to 7 for 'Sun'."""
    day = _col(day)
    names = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    expr = None
    for i, name in enumerate(names, start=1):
        expr = F.when(day == name, F.lit(i)) if expr is None else expr.when(day == name, F.lit(i))
    return expr


def is_weekend(day) -> Column:
    """True for Saturday and Sunday, false otherwise (also for NULL)."""
    return F.coalesce(_col(day).isin("Sat", "Sun"), F.lit(False))
