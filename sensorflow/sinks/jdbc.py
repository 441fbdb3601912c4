"""Update-else-insert into a relational table over JDBC.

The winners (one row per key) are written in parallel to a staging table with Spark's JDBC
writer. The database then updates every matching row and inserts the rest, in one transaction:
by ``MERGE`` or, on MySQL and MariaDB, by an update and an insert, which need no unique key.
Running it again with the same winners leaves the table unchanged. The JDBC driver must be on
the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def _quote(name: str, mark: str = '"') -> str:
    return mark + name.replace(mark, mark * 2) + mark


def _mysql_statements(table: str, staging: str, columns: list[str], key: str) -> list[str]:
    """Keys match byte by byte; comparing them as text first lets the database use an index."""
    names = {c: _quote(c, "`") for c in columns}
    same = f"s.{names[key]} = t.{names[key]} AND CAST(s.{names[key]} AS BINARY) = CAST(t.{names[key]} AS BINARY)"
    changes = ", ".join(f"{n} = (SELECT s.{n} FROM {staging} s WHERE {same})" for c, n in names.items() if c != key)
    return [f"UPDATE {table} t SET {changes} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same})",
            f"INSERT INTO {table} ({', '.join(names.values())}) SELECT {', '.join('s.' + n for n in names.values())} "
            f"FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {same})"]


def upsert_statements(url: str, table: str, staging: str, columns: list[str], key: str) -> list[str]:
    """SQL that merges ``staging`` into ``table`` on ``key``, for the database behind ``url``."""
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return _mysql_statements(table, staging, columns, key)
    others = [c for c in columns if c != key]
    return [f"MERGE INTO {table} t USING {staging} s ON t.{_quote(key)} = s.{_quote(key)} "
            f"WHEN MATCHED THEN UPDATE SET "
            + ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in others)
            + f" WHEN NOT MATCHED THEN INSERT ({', '.join(_quote(c) for c in columns)}) "
            f"VALUES ({', '.join('s.' + _quote(c) for c in columns)})"]


def upsert_jdbc(winners: DataFrame, url: str, table: str, key: str = "id",
                properties: dict[str, str] | None = None, column_types: str | None = None) -> None:
    """Merge ``winners`` into ``table`` on ``key`` (all rows with that key are updated)."""
    spark = winners.sparkSession
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    writer = winners.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        conn.setAutoCommit(False)
        try:
            for statement in upsert_statements(url, table, staging, winners.columns, key):
                stmt.executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            stmt.executeUpdate(f"DROP TABLE {staging}")
            stmt.close()
    finally:
        conn.close()
