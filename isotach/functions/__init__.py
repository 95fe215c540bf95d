"""Column expressions. All use Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
