"""Exceptions that distinguish data errors from cluster failures.

Executors detect bad data inside expressions, which can only raise an error message. The message
is tagged with the error type, and `data_errors` converts it to an exception that callers can catch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F


class DataError(ValueError):
    """The input data is invalid, so retrying the job will not help."""

    @classmethod
    def as_column(cls, template: str, *values: Column | str) -> Column:
        """Return an expression that raises this error. `values` fill the `%s` placeholders in `template`."""
        return F.raise_error(F.format_string(f"[{cls.__name__}] {template}", *values))


class MalformedValueError(DataError):
    """A date or number in a retained record does not match its format."""


class BrokenFileError(DataError):
    """A CSV file has an encoding error, an unclosed quote or a record with the wrong number of fields."""


# Prefixes that identify each error in a Spark exception message. A bare tag would also match
# a query plan included in the message.
_ERROR_MARKERS = {
    f"[USER_RAISED_EXCEPTION] [{MalformedValueError.__name__}]": MalformedValueError,
    f"[USER_RAISED_EXCEPTION] [{BrokenFileError.__name__}]": BrokenFileError,
    "[MALFORMED_CSV_RECORD]": BrokenFileError,
}


@contextmanager
def data_errors() -> Iterator[None]:
    """Re-raise a tagged Spark exception as the matching `DataError`. Other exceptions propagate unchanged."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        for marker, error_class in _ERROR_MARKERS.items():
            if match := re.search(
                rf"{re.escape(marker)} (.*?)(?: SQLSTATE|$)", message, re.MULTILINE
            ):
                raise error_class(match.group(1)) from error
        raise
