"""Fixtures for scalability tests, which run large-table code paths on small synthetic data and inspect the shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from scrubline.sources import storage
from tests.support import settings


class ShuffleRecorder(list):
    """Records the input column names of each shuffle in the inspected query plans."""

    def of(self, df: DataFrame) -> DataFrame:
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan):
            self.append(set(re.findall(r"(\w+)#", columns)))
        return df

    def carrying(self, *columns: str) -> int:
        return sum(shuffle.issuperset(columns) for shuffle in self)


@pytest.fixture
def shuffles(spark, as_if_large, monkeypatch):
    """Record the shuffles of every staged DataFrame and of any passed to :meth:`ShuffleRecorder.of`."""
    recorder = ShuffleRecorder()
    original_stored = storage._stored
    monkeypatch.setattr(
        storage,
        "_stored",
        lambda rows, *args, **kwargs: original_stored(
            recorder.of(rows), *args, **kwargs
        ),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield recorder
