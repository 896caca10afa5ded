"""Column expressions. All use only built-in Spark functions and are safe under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"
