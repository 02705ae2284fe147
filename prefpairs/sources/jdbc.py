"""Publishing a result table to a relational database through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replaces the rows of a database table with ``df`` through JDBC.

    ``truncate`` keeps the table's definition, so a rerun leaves one copy of
    each row.  String columns are declared ``VARCHAR`` so that every database
    can filter on them.
    """
    props = dict(properties or {})
    props.setdefault("truncate", "true")
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if strings:
        props.setdefault("createTableColumnTypes", ", ".join(f"{c} VARCHAR(1024)" for c in strings))
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=props)
