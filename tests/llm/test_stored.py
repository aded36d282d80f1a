"""Intermediate tables go once they are no longer needed, and only those."""

from pathlib import Path

import pytest

from cellar.llm.stored import stored, temporary_tables


def folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_tables_of_a_block_are_removed_when_it_ends(spark):
    before = stored(spark.range(3))
    with temporary_tables(spark):
        outer = folder(stored(spark.range(4)))
        with temporary_tables(spark):
            inner = folder(stored(spark.range(5)))
            assert inner.exists()
        assert outer.exists() and not inner.exists()
    assert not outer.exists() and before.count() == 3


def test_tables_are_removed_after_an_error(spark):
    with pytest.raises(ValueError), temporary_tables(spark):
        failed = folder(stored(spark.range(4)))
        raise ValueError
    assert not failed.exists()
