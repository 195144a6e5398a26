"""File sources: CSV uploads of differing layout, lead JSON, recordings."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import leads
from salescast.operators import orders as ops
from salescast.plans import deal_jobs, orders
from salescast.sources import files
from salescast.sources.uploads import DEAL_FIELDS

# Made-up order lines for the test.
LINES = ["C1,P1,2024-01-05 10:00:00,3,2024-01-05", "C2,P2,2024-02-01,x,", "C3,P1,2024-02-30,2,"]


def _write(folder: str, name: str, text: str, newline: str = "\n") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(newline.join(text.splitlines()) + newline)
    return path


def test_order_csv_is_read_by_position(spark):
    folder = tempfile.mkdtemp(prefix="salescast-csv-")
    headed = _write(folder, "headed.csv", "\n".join(["cust,prod,when,qty,refill", *LINES]), newline="\r\n")
    bare = _write(folder, "bare.csv", "\n".join(LINES))
    a = files.read_order_csv(spark, headed, header=True)
    b = files.read_order_csv(spark, bare, header=False)
    assert a.columns == files.ORDER_FIELDS == b.columns
    assert a.count() == 3 and b.count() == 3
    rows = sorted(r.customer_id for r in a.collect())
    assert rows == ["C1", "C2", "C3"]
    raw = a.withColumn("batch_id", F.lit(1).cast("bigint")).withColumn("received_at", F.lit(None).cast("timestamp"))
    assert [r.reason for r in ops.rejected_order_lines(raw).orderBy("customer_id").collect()] == [
        "missing_quantity", "bad_date"
    ]


def _upload(folder: str, number: int, text: str) -> None:
    os.makedirs(f"{folder}/upload_id={number}", exist_ok=True)
    with open(f"{folder}/upload_id={number}/lines.csv", "w", newline="") as f:
        f.write(text)


def test_order_files_of_any_layout(spark, tmp_path):
    """All lines are made up. Text keeps its spaces, quotes, commas and line breaks."""
    folder = str(tmp_path)
    _upload(folder, 1, 'a,b,c,d,e\r\n C1 ,P1,2024-01-05,3,\r\n"C ""2"", x\ny",P2,2024-02-01,2,\r\n,P3,2024-02-01,2,\r\n')
    _upload(folder, 2, '\ufeffquantity,extra,product_id,last_refill_date,order_date,customer_id,extra\n4,?,P9,,2024-03-01 10:00:00,C3,!\n')
    _upload(folder, 3, "a,b,c,d,e\n")
    found = orders.import_order_files(spark, folder)
    assert sorted((r.customer_id, r.product_id, r.quantity, r.batch_id) for r in found.collect()) == [
        (" C1 ", "P1", 3, 1), ('C "2", x\ny', "P2", 2, 1), ("C3", "P9", 4, 2)]
    _upload(folder, 4, "customer_id,product_id\nC1,P1\n")
    _upload(folder, 5, "")
    with pytest.raises(ValueError, match="upload_id=4.*order_date.*upload_id=5"):
        orders.import_order_files(spark, folder)


def test_deal_files_are_appended_once(spark, tmp_path):
    """All deals are made up. Headers differ in case, spacing and order."""
    names = [n for n, _ in DEAL_FIELDS]
    values = {**dict.fromkeys(names, ""), "lead_id": "L1", "emails_sent": "3", "calls_made": "4.0", "target_price": "NaN", "class": "1"}
    line = lambda order: ",".join(values[n] for n in order)
    _upload(f"{tmp_path}/in", 1, ",".join(names) + "\n" + line(names) + "\n" + line(names) + "\n")
    _upload(f"{tmp_path}/in", 2, ",".join(f" {n.upper().replace('_', ' ')} " for n in reversed(names)) + "\n" + line(reversed(names)) + "\n")
    for _ in range(2):
        master = deal_jobs.import_deal_files(spark, f"{tmp_path}/in", f"{tmp_path}/master")
        assert sorted((r.batch_id, r.lead_id, r.emails_sent, r.calls_made, r.target_price, r["class"]) for r in master.collect()) == [
            (1, "L1", 3, 4, None, 1), (1, "L1", 3, 4, None, 1), (2, "L1", 3, 4, None, 1)]
    assert dict(master.dtypes)["batch_id"] == "bigint"
    _upload(f"{tmp_path}/in", 3, ",".join([*names, "Lead ID"]) + "\n")
    with pytest.raises(ValueError, match="lead_id"):
        deal_jobs.import_deal_files(spark, f"{tmp_path}/in", f"{tmp_path}/master")


def test_lead_json_and_recordings(spark):
    folder = tempfile.mkdtemp(prefix="salescast-leads-")
    _write(folder, "leads.json", '{"lead_id": "L1", "emails_sent": 4}\n{"lead_id": "L2"}')
    schema = T.StructType([T.StructField(n, T.StringType() if k == "string" else T.DoubleType() if k == "double"
                                         else T.LongType()) for n, k in leads.LEAD_FIELDS])
    df = files.read_lead_json(spark, os.path.join(folder, "leads.json"), schema)
    assert df.count() == 2 and df.columns == [n for n, _ in leads.LEAD_FIELDS]
    audio = tempfile.mkdtemp(prefix="salescast-audio-")
    with open(os.path.join(audio, "call.wav"), "wb") as f:
        f.write(b"RIFF" + bytes(60))  # made-up audio bytes for the test
    with open(os.path.join(audio, "notes.txt"), "w") as f:
        f.write("x")
    rec = files.read_recordings(spark, audio, glob="*.wav").collect()
    assert len(rec) == 1 and rec[0].length == 64
