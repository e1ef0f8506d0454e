"""Binary indicator columns and id formats for batches and model versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_ID_FORMAT = "batch_%04d"
VERSION_FORMAT = "v%03d"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def match_flag(left: Column, right: Column) -> Column:
    """Return 1 if both values are non-null and equal, otherwise 0. Nulls never match."""
    return flag(left == right)


def batch_id(batch_no: Column) -> Column:
    return F.format_string(BATCH_ID_FORMAT, batch_no)
