"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from pyspark.sql import Column

ColumnOrName = Column | str
