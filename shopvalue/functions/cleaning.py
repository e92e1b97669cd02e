"""Column expressions for cleaning raw invoice lines.

Every expression here is a built-in Spark function, so cleaning fuses with the
Parquet scan into one whole-stage-codegen span and never leaves the JVM.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopvalue.schemas import LINE_TOTAL_TYPE, PRICE_TYPE

# ISO text, e.g. 2023-11-14 09:05:00
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Month-first text, e.g. 11/14/2023 9:05; month, day and hour may have one digit.
# Any other text matches too, with empty groups.
US_DATE_PATTERN = r"(?s)^(?:(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})|.*)\z"

# Leading/trailing Unicode white space (Java regex)
EDGE_WHITESPACE_PATTERN = r"(?U)^\s+|\s+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(invoice_no="InvoiceNo", prefix: str = "C") -> Column:
    """True when the invoice number starts with the cancellation prefix.

    Case-sensitive and untrimmed; a missing invoice number is not a
    cancellation (the result is False, never null).
    """
    return F.coalesce(_col(invoice_no).startswith(prefix), F.lit(False))


def has_customer(customer_id="CustomerID") -> Column:
    return _col(customer_id).isNotNull()


def positive_quantity(quantity="Quantity") -> Column:
    return F.coalesce(_col(quantity) > 0, F.lit(False))


def positive_price(price="UnitPrice") -> Column:
    """UnitPrice > 0 and not NaN (Spark orders NaN above every number)."""
    p = _col(price)
    return F.coalesce((p > 0) & ~F.isnan(p), F.lit(False))


def cleaning_tests(prefix: str = "C") -> list[tuple[str, Column]]:
    """The four cleaning tests in the order they are applied."""
    return [
        ("not_cancelled", ~is_cancelled(prefix=prefix)),
        ("has_customer", has_customer()),
        ("positive_quantity", positive_quantity()),
        ("positive_price", positive_price()),
    ]


def keep_line(prefix: str = "C") -> Column:
    """True for a raw line that survives all four cleaning tests."""
    cond = None
    for _, test in cleaning_tests(prefix):
        cond = test if cond is None else cond & test
    return cond


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and Python time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def parse_invoice_date(text="InvoiceDate") -> Column:
    """Read invoice-date text as a zone-less timestamp, or null.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and month-first ``M/d/yyyy H:mm`` (month,
    day and hour with one or two digits, minutes with two).  Text matching
    neither shape, or naming an impossible date or time, gives null.  Month-first
    text is put in ISO order, so both are read by the cast, which is much faster
    than a parser with a date pattern.  The cast alone would accept other shapes.
    """
    t = _col(text)
    reordered = F.regexp_replace(t, US_DATE_PATTERN, "$3-$1-$2 $4:$5")
    return F.when(t.contains("/"), reordered.try_cast("timestamp_ntz")).when(
        t.rlike(ISO_DATE_PATTERN), t.try_cast("timestamp_ntz")
    )


def checked_invoice_date(text="InvoiceDate", parsed="_parsed_date", kept: Column | None = None) -> Column:
    """The already parsed date, failing the job where non-null text did not parse.

    ``parsed`` names a column holding :func:`parse_invoice_date` of ``text``.
    """
    t, p = _col(text), _col(parsed)
    bad = t.isNotNull() & p.isNull()
    if kept is not None:
        bad = bad & kept
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit("unreadable InvoiceDate text on a kept line: '"), t, F.lit("'"))),
    ).otherwise(p)


def normalize_customer_id(customer_id="CustomerID") -> Column:
    """Remove one trailing ``.0``, then strip leading/trailing Unicode white space.

    The order matters: ``'7.0 '`` keeps its suffix and becomes ``'7.0'``,
    while ``' 7.0'`` becomes ``'7'``.  A spaces-only id becomes ``''``.  Ids that
    begin and end with a visible ASCII character have nothing to strip.
    """
    c = _col(customer_id)
    whole = F.when(c.endswith(".0"), F.left(c, F.length(c) - 2)).otherwise(c)
    visible = [edge.between("!", "~") for edge in (F.left(whole, F.lit(1)), F.right(whole, F.lit(1)))]
    return F.when(visible[0] & visible[1], whole).otherwise(F.regexp_replace(whole, EDGE_WHITESPACE_PATTERN, ""))


def to_price(price="UnitPrice") -> Column:
    """UnitPrice as a 4-place decimal, rounded half up."""
    return _col(price).cast(PRICE_TYPE)


def line_total(quantity="Quantity", price_decimal=None) -> Column:
    """TotalPrice = Quantity x UnitPrice, exact in decimal arithmetic."""
    p = to_price() if price_decimal is None else _col(price_decimal)
    return (_col(quantity).cast("decimal(10,0)") * p).cast(LINE_TOTAL_TYPE)
