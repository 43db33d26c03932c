"""Reading landed contact files: line numbers across many splits, stray carriage
returns, invalid bytes (the file contents are made up for the test)."""

from __future__ import annotations

import os
import tempfile

from relaycast.sources import contact_files as cf


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="relaycast-files-")
    big = [f"2557{i:08d},ZONE{i % 7},x" for i in range(20000)]
    big[5] = "2557000000,odd\rline"
    with open(f"{folder}/big.csv", "w", newline="") as fh:
        fh.write("MSISDN,ZONE,X\n" + "\n".join(big) + "\n")
    with open(f"{folder}/small.txt", "wb") as fh:
        fh.write(b"0712345678\n\n\xff\xfe0712\n0712345679")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = cf.read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert by_file["big.csv"] == {i + 1: line for i, line in enumerate(["MSISDN,ZONE,X"] + big)}
    assert by_file["small.txt"] == {1: "0712345678", 2: "", 3: "��0712", 4: "0712345679"}
    inv = {r.file_name: r for r in cf.landing_folder_inventory(spark, folder).collect()}
    assert inv["big.csv"].format == "CSV" and inv["small.txt"].bytes == os.path.getsize(f"{folder}/small.txt")
