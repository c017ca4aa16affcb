"""Test parsing, schema inference, landing, loads and exports. All malformed records here are synthetic."""

import os
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from shelfwise.sources.relational import Database
from tests.compare import assert_same_rows


def test_failed_jdbc_load_preserves_table_and_can_be_retried(spark):
    database = Database.of_session(spark)
    long_text = "\U0001f4da long\r\n" * 20_000
    database.replace_table("served", spark.range(3).withColumn("text", F.lit("old")))

    failing_col = F.when(F.col("id") == 9, F.raise_error("stopped")).otherwise("half")
    with pytest.raises(Exception, match="stopped"):
        database.replace_table(
            "served", spark.range(10).withColumn("text", failing_col)
        )
    assert_same_rows(
        database.read_table("served", "id", []),
        [(row_id, "old") for row_id in range(3)],
    )

    database.replace_table(
        "served", spark.range(10).withColumn("text", F.lit(long_text))
    )
    assert_same_rows(
        database.read_table("served", "id", [2, 2, 7]),
        [(row_id, long_text) for row_id in range(10)],
    )


def test_duplicate_rows_from_task_retry_are_not_published(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = Database.of_session(spark)
    database.replace_table("retried", spark.range(3))
    assert_same_rows(database.read_table("retried", "id", [1]), [(0,), (1,), (2,)])


def create_ddl_autocommit_connection(table_name):
    connection = Mock()
    metadata = connection.getMetaData()
    metadata.dataDefinitionCausesTransactionCommit.return_value = True
    metadata.getTables().next.side_effect = [True, False]
    metadata.getTables().getString.return_value = table_name
    return connection, connection.createStatement().executeUpdate


def test_mysql_swaps_tables_in_one_statement(spark):
    connection, execute_update = create_ddl_autocommit_connection("t")
    Database(spark, "jdbc:mysql://db.example/site").swap(connection, "s", "t")
    statements = [call.args[0] for call in execute_update.call_args_list]
    assert statements == ["RENAME TABLE t TO s_old, s TO t, s_old TO s", "DROP TABLE s"]


def test_unsupported_atomic_swap_raises_and_preserves_table(spark):
    connection, execute_update = create_ddl_autocommit_connection("t")
    with pytest.raises(RuntimeError, match="in one step"):
        Database(spark, "jdbc:other://db.example/site").swap(connection, "s", "t")
    execute_update.assert_not_called()


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        Database.of_session(spark).replace_table("a; DROP TABLE b", spark.range(1))
