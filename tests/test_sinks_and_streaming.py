import os

import pyarrow as pa
import pyarrow.parquet as pq
from slidewatch.streaming import jobs as streams
from slidewatch.streaming.keyed import read_keyed, run_update, stream_table


def write_part(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def test_page_stream_latest_late_rows_and_restart(spark, scratch):
    from datetime import datetime as dt

    schema = pa.schema([("url", pa.string()), ("final_url", pa.string()), ("status", pa.int32()),
                        ("fetched_at", pa.timestamp("us"))])
    land = f"{scratch}/land"
    os.makedirs(land)
    write_part(land, "b1.parquet", [{"url": "a", "final_url": "A2", "status": 200, "fetched_at": dt(2024, 1, 2)},
                                    {"url": "b", "final_url": None, "status": None, "fetched_at": dt(2024, 1, 2)}],
               schema)
    spark_schema = spark.read.parquet(f"{land}/b1.parquet").schema
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    run_update(streams.page_stream_latest(stream_table(spark, land, spark_schema)), table, ck)
    # A late fetch (older time) arrives after a newer one, then a newer one; the query restarts each time.
    write_part(land, "b2.parquet", [{"url": "a", "final_url": "A1", "status": 200, "fetched_at": dt(2024, 1, 1)},
                                    {"url": "b", "final_url": "B", "status": 200, "fetched_at": dt(2024, 1, 1)}],
               schema)
    run_update(streams.page_stream_latest(stream_table(spark, land, spark_schema)), table, ck)
    run_update(streams.page_stream_latest(stream_table(spark, land, spark_schema)), table, ck)
    got = {r.url: (r.final_url, r.fetches) for r in
           read_keyed(spark, table, streams.PAGE_LATEST_KEYS, streams.PAGE_LATEST_COLUMNS).collect()}
    assert got == {"a": ("A2", 2), "b": ("B", 2)}
