"""Broadcasts follow the measured size of a table, and the joined rows don't depend on it."""

import pytest

from salesmart.operators.joins import VALUE_BYTES, broadcast_if_small, table_bytes


def test_long_texts_and_nulls_count_by_their_size(spark):
    table = spark.createDataFrame([(1, "a" * 1000), (2, None), (3, "é")], "id long, name string")
    assert table_bytes(table) == 3 * 2 * VALUE_BYTES + 1000 + 2
    assert table_bytes(table.limit(0)) == 0


def test_only_tables_within_the_limit_carry_a_hint(spark):
    table = spark.createDataFrame([(1, "a" * 1000)], "id long, name string")
    hint = "ResolvedHint (strategy=broadcast)"
    size = table_bytes(table)
    plans = [broadcast_if_small(table, n)._jdf.queryExecution().analyzed().toString() for n in (size, size - 1)]
    assert [hint in plan for plan in plans] == [True, False]
