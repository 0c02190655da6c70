"""Column expressions that parse delimited text into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

# Strings that represent a missing value in external CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"
# Possessive quantifiers prevent a stack overflow in the regex engine on long quoted fields.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def is_missing(text: Column) -> Column:
    """Return whether the text is one of `MISSING_TOKENS`."""
    return text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace `MISSING_TOKENS` with null, leaving other text unchanged."""
    return F.when(~is_missing(text), text)


def nullify_sentinel(text: Column, token: str = "None") -> Column:
    """Replace exact matches of ``token`` with null. Other missing-value tokens are kept as real values."""
    return F.when(text != token, text)


def parse_as(text: Column, data_type: DataType, field_name: str) -> Column:
    """Parse text as ``data_type``. Malformed text fails the job with an error that includes ``field_name``."""
    if isinstance(data_type, StringType):
        return null_if_missing(text)
    value = text.try_cast(data_type)
    if isinstance(data_type, DateType):
        value = F.when(text.rlike(ISO_DATE_PATTERN), value)
    elif isinstance(data_type, DoubleType):
        value = F.nanvl(value, F.lit(None))
    error_message = F.concat(
        F.lit(f"{field_name} is not a valid {data_type.simpleString()}: "), text
    )
    return F.when(~is_missing(text), F.coalesce(value, F.raise_error(error_message)))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoting them without trimming whitespace.

    Unlike ``from_csv``, this needs no schema, so the number of fields can vary between lines.
    """

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
