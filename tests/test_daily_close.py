"""Days closed by the sales stream: late lines, batch sizes, and a stop within a batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.schemas import BRONZE, SALES
from starloom.streaming import daily_close

# Order date, amount and quantity of lines made up for this test, by file.
FILES = [[(20240101, 5, 1), (20240202, 7, 1), (20240101, 1, 1), (20240102, 2, 1), (None, 9, 9)],
         [(20240101, 3, 1), (20990101, 4, 2), (20240203, None, None), (20240201, 6, 1)],
         [(20240110, 8, 1), (20240320, 1, 1), (20240202, 2, 1), (20240202, 3, 1)]]
EXPECTED = {(1, 1): (1, 5, 1, 2, 4, 2), (1, 2): (1, 2, 1, 0, None, None), (1, 10): (1, 8, 1, 0, None, None), (2, 1): (1, 6, 1, 0, None, None),
            (2, 2): (1, 7, 1, 2, 5, 2), (2, 3): (1, None, None, 0, None, None), (3, 20): (1, 1, 1, 0, None, None), (2099, 1): (1, 8, 2, 0, None, None)}


@pytest.mark.parametrize("files_per_batch", [1, 2, 3])
def test_days_close_alike_for_all_batch_sizes(spark, tmp_path, monkeypatch, files_per_batch):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for i, lines in enumerate(FILES):
        rows = [(f"SO{i}", "P", 1, d, None, None, s, q, s) for d, s, q in lines]
        spark.createDataFrame(rows, BRONZE[SALES]).coalesce(1).write.parquet(f"{landing}/file-{i}")

    def run():
        daily_close.start_daily_close(spark, landing, table, checkpoint, files_per_batch=files_per_batch).awaitTermination()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # stops the first batch after it has written its corrections
        patch.setattr(daily_close.F, "sum", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert daily_close.read_final_days(spark, table).count() == 0
    run()
    run()  # nothing new has arrived
    found = {(r.order_date.year if r.order_date.year > 2024 else r.order_date.month, r.order_date.day): tuple(r)[1:]
             for r in daily_close.daily_sales_with_corrections(spark, table).collect()}
    assert found == EXPECTED
    final = [r.order_date for r in daily_close.read_final_days(spark, table).collect()]
    assert len(final) == len(set(final)) and max(final) == dt.date(2024, 2, 3)
    still_open = daily_close._last_state(spark, table)[1].where(F.col("order_date").isNotNull())
    assert {r.order_date.year for r in still_open.collect()} == {2024, 2099} and still_open.count() == 2
