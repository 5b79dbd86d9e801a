"""Re-delivered records in a stream, with short and long memory."""

from __future__ import annotations

from collections import Counter

import pytest

from fieldseal.plans.common import table
from fieldseal.streaming.jobs import stream_redelivery_dedup


@pytest.mark.parametrize("name, remember", [("sf0.001", "1 hour"), ("odd", "0 seconds")])
def test_each_record_passes_once(spark, data_root, tmp_path, name, remember):
    tables_dir = f"{data_root}/{name}"
    clear = table(spark, tables_dir, "cardholder_records")
    found = stream_redelivery_dedup(spark, tables_dir, root=f"{tmp_path}/run", remember=remember)
    assert found.dtypes == clear.dtypes
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, clear.distinct().collect()))
    again = stream_redelivery_dedup(spark, tables_dir, root=f"{tmp_path}/run", remember=remember)
    assert again.count() == found.count()
