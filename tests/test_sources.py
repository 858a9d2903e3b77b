"""Reading with declared schemas."""

from __future__ import annotations

import os
import tempfile

import pytest

from niaga.sources.tables import SchemaMismatch, read_table


def test_strict_read_fails_on_a_type_mismatch(spark):
    root = tempfile.mkdtemp(prefix="niaga-src-")
    # A store table whose id was exported as text, made up for the test.
    spark.createDataFrame([("7", "Shop")], "store_id string, store_name string").write.parquet(
        os.path.join(root, "store.parquet")
    )
    with pytest.raises(SchemaMismatch, match="store_id"):
        read_table(spark, root, "store", strict=True)


def test_declared_schema_reads_the_sample_tables(spark, data_dir):
    for name in ("salesorder_header", "item", "store", "label_request"):
        df = read_table(spark, os.path.join(data_dir, "odd"), name, strict=True)
        assert df.count() > 0
