"""Readers: declared schemas, CSV exports with null tokens, clear failures."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from riskbeam.functions.numeric import nan_to_null
from riskbeam.plans import customers
from riskbeam.sources.tables import CSV_NULL_TOKENS, SCHEMAS, check_input, read_csv_table, read_table


def test_missing_table_fails_clearly(spark):
    with pytest.raises(FileNotFoundError, match="transactions"):
        read_table(spark, tempfile.mkdtemp(prefix="empty-"), "transactions")


def test_csv_export_reads_back_like_parquet(spark, small_dir):
    parquet = read_table(spark, small_dir, "transactions")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "transactions.csv")
    # NULLs are written as the text NA, as a spreadsheet export would.
    parquet.write.option("header", True).option("nullValue", "NA").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(folder)
    back = read_csv_table(spark, folder, "transactions")
    assert back.schema.simpleString() == parquet.schema.simpleString()
    assert back.count() == parquet.count()
    # NaN amounts are written as text NaN and text such as n/a or empty text is
    # a null token, so all of those come back as NULL.
    expected = parquet.withColumn("Amount", nan_to_null("Amount")).withColumn("Value", nan_to_null("Value"))
    for field in parquet.schema.fields:
        if field.dataType.simpleString() == "string":
            c = F.col(field.name)
            expected = expected.withColumn(field.name, F.when(~c.isin(CSV_NULL_TOKENS), c))
    assert sorted(back.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_csv_bad_number_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    path = os.path.join(folder, "tx.csv")
    # A made-up two-row export: one junk amount, one empty customer.
    with open(path, "w") as f:
        f.write("TransactionId,CustomerId,Amount,TransactionStartTime\n")
        f.write("1,10,abc,2025-09-01\n")
        f.write("2,,12.5,n/a\n")
    rows = sorted(read_csv_table(spark, path, "transactions").select(
        "TransactionId", "CustomerId", "Amount", "TransactionStartTime").collect())
    assert [tuple(r) for r in rows] == [(1, 10, None, "2025-09-01"), (2, None, 12.5, None)]


def test_input_check_flags_small_loads(spark, small_dir):
    check = check_input(read_table(spark, small_dir, "transactions"), "transactions")
    assert check.small and check.rows > 0
    assert set(SCHEMAS) >= {"transactions", "score_requests", "model_weights"}


def test_csv_roundtrip_shuffles_hashes_only_and_sees_moved_values(spark, monkeypatch, small_dir):
    table = customers.read_table(spark, small_dir, "transactions").limit(20)
    moved = table.withColumns({"ProviderId": F.lit(None).cast("string"), "ProductId": F.lit("p")})
    swapped = moved.withColumns({"ProviderId": F.lit("p"), "ProductId": F.lit(None).cast("string")})
    monkeypatch.setattr(customers, "read_table", lambda *_: moved)
    assert customers.csv_transactions_roundtrip(spark, small_dir).count() == 20
    monkeypatch.setattr(customers, "read_csv_table", lambda *_: swapped)
    with pytest.raises(ValueError, match="differs"):
        customers.csv_transactions_roundtrip(spark, small_dir)
