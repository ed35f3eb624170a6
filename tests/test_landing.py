"""Loading a folder of report files, with made-up reports."""

import os
from painel.sources.addresses import plain_address
from painel.sources.landing import read_landed_files

from .test_parsing import AMOUNT_REPORT, COUNT_REPORT

FILES = {"_sia_quantidade_aprovada_Jan-2024.csv": COUNT_REPORT, "sia_valor_aprovado_Jan_2024.html": AMOUNT_REPORT, "sia_valor_aprovado_Fev_2024.htm": "short",
         "notes.txt": COUNT_REPORT}


def landed_folder(root):
    for name, text in FILES.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as out:
            out.write(text)
    # Listed as a file but without anything to open.
    os.mkfifo(os.path.join(root, "pipe.csv"))
    return root


def test_every_name_is_read(spark, scratch_dir):
    found = {r["file"]: bytes(r["content"]).decode() for r in read_landed_files(spark, landed_folder(scratch_dir)).collect()}
    assert found == {n: t for n, t in FILES.items() if n != "notes.txt"}
    assert read_landed_files(spark, os.path.join(scratch_dir, "missing")).count() == 0


def test_addresses_of_shared_stores():
    given = ["s3a://bucket/a b", "s3n://bucket/x", "dbfs:/mnt/x", "dbfs:///mnt/x", "file:/tmp/x", "file:///tmp/x", "/tmp/x", "hdfs://host/x", "gs://bucket/x"]
    assert [plain_address(a) for a in given] == [
        "s3://bucket/a b", "s3://bucket/x", "/dbfs/mnt/x", "/dbfs/mnt/x", "/tmp/x", "/tmp/x", "/tmp/x", "hdfs://host/x", "gs://bucket/x"]
