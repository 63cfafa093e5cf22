"""Strict parsers for manually entered text. Invalid input yields null instead of failing a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# A plain cast would also accept '2024', '2024-1-5', the year 0 and text padded with line breaks.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_date(text: Column | str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, allowing only spaces as padding."""
    return _trim_and_match(text, _ISO_DATE_PATTERN).try_cast("date")


def parse_integer(text: Column | str, data_type: DataType | str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit `data_type`, allowing only space padding."""
    return _trim_and_match(text, _INTEGER_PATTERN).try_cast(data_type)


def _trim_and_match(text: Column | str, pattern: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed)
