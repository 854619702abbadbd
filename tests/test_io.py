import os
import tempfile

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from queuewise.sources.files import read_csv, write_csv
from queuewise.sources.tickets import MissingColumnsError, read_tickets


def test_csv_round_trip_keeps_text_intact(spark):
    schema = StructType([StructField("k", StringType()), StructField("v", StringType())])
    rows = [("1", 'say "hi", then\nleave'), ("2", "back\\slash\r\nline"), ("3", "  edge spaces  "),
            ("4", ""), ("5", None)]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    write_csv(df, out)
    back = read_csv(spark, out, schema)
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


def test_csv_tickets_missing_columns_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("ticket_id,subject,queue," + ",".join(f"tag_{i}" for i in range(1, 8)) + "\n1,a,b" + "," * 7 + "\n")
    with pytest.raises(MissingColumnsError) as err:
        read_tickets(spark, bad, "csv")
    assert err.value.missing == ["body", "tag_8"]
    good = os.path.join(folder, "good.csv")
    header = "ticket_id,created_at,subject,body,queue," + ",".join(f"tag_{i}" for i in range(1, 9))
    with open(good, "w") as fh:
        fh.write(header + "\n")
        fh.write('7,2026-01-05 10:00:00,"multi\nline ""quoted""",x,NA' + "," * 8 + "\n")
    df = read_tickets(spark, good, "csv")
    r = df.first()
    assert r["subject"] == 'multi\nline "quoted"' and r["queue"] is None and r["ticket_id"] == 7
