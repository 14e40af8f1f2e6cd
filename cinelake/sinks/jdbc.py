"""Publishing the model tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` text declaring every column's database type.

    Ids stay BIGINT or INT, decimals keep their precision and scale, booleans
    stay BOOLEAN; text columns use the dialect's unbounded text type, so
    they are left to the default mapping.
    """
    declared = []
    for field in df.schema.fields:
        t = field.dataType
        if isinstance(t, T.LongType):
            declared.append(f"{field.name} BIGINT")
        elif isinstance(t, T.IntegerType):
            declared.append(f"{field.name} INT")
        elif isinstance(t, T.DecimalType):
            declared.append(f"{field.name} DECIMAL({t.precision},{t.scale})")
        elif isinstance(t, T.BooleanType):
            declared.append(f"{field.name} BOOLEAN")
    return ", ".join(declared)


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int | None = None) -> None:
    """Replace ``table`` with ``df``, declaring column types; partitions write in parallel.

    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.mode("overwrite").option("truncate", "false")
    types = column_types(df)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=properties or {})


def publish_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                   schema: str | None = None) -> None:
    """Write every table of the model, each replacing the table of that name."""
    for name, df in tables.items():
        write_table(df, url, f"{schema}.{name}" if schema else name, properties)


def read_table(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
