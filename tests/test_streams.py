"""Streams take all that has landed in one micro-batch, so that a call costs one update of the results."""

import glob
import os

from marketlens.streaming.jobs import daily_order_counts, envelope_stream, open_envelope
from tests.cases import frames, line, order


def test_files_that_landed_make_one_micro_batch(spark, scratch):
    names = ["order_headers", "order_items"]
    for i in range(3):
        rows = frames(spark, order_headers=[order(f"o{i}")], order_items=[line(f"o{i}", 1, "1.00", "0.50")])
        for name in names:
            rows[name].coalesce(1).write.parquet(os.path.join(scratch, "landing", name, f"part-{i}"))
    seen = []

    def sink(batch, epoch):
        tables = open_envelope(batch, names)
        seen.append([sorted(r.order_id for r in tables[name].collect()) for name in names])

    stream = envelope_stream(spark, os.path.join(scratch, "landing"), names)
    (stream.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(scratch, "progress"))
     .trigger(availableNow=True).start().awaitTermination())
    assert seen == [[["o0", "o1", "o2"]] * 2]
