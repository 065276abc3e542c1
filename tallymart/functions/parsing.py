"""Strict parsing of CSV fields, dates and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

# Matches one field and its trailing comma, anchored at the end of the previous match.
_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'

# The required format for each type. A plain cast would also accept "2024-1-5", " 7" or "1e3".
_TYPE_PATTERNS = {
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    LongType: r"\A-?[0-9]+\z",
    IntegerType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(?:\.[0-9]+)?\z",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line, preserving quotes and stopping at the first field with invalid quoting."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD))
    return F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes, preserving whitespace and backslashes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null if invalid. Decimals round half away from zero."""
    pattern = _TYPE_PATTERNS.get(type(data_type))
    return F.when(text.rlike(pattern), text.try_cast(data_type)) if pattern else text
