import os
import tempfile

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from flowlens.sources.csv_files import read_flow_csv, read_headerless_csv, read_with_null_tokens, snake_case


def test_snake_case():
    assert snake_case(" Flow Bytes/s") == "flow_bytes_s" and snake_case("Init_Win_bytes_forward") == "init_win_bytes_forward"


def test_flow_csv_with_spaced_and_repeated_headers(spark):
    folder = tempfile.mkdtemp(prefix="flowlens-csv-")
    # made-up capture file: spaced headers, a repeated header and a 0x96 label separator
    with open(os.path.join(folder, "day1.csv"), "wb") as fh:
        fh.write(b" Destination Port, Fwd Header Length, Fwd Header Length, Label\n")
        fh.write(b"80,20,20,Web Attack \x96 XSS\n443,32,32,BENIGN\n")
    df = read_flow_csv(spark, folder)
    assert df.columns == ["destination_port", "fwd_header_length", "fwd_header_length_1", "label", "capture"]
    rows = sorted(df.collect(), key=lambda r: r["destination_port"])
    assert rows[1]["label"] == "Web Attack \x96 XSS" and rows[0]["capture"] == "day1.csv"


def test_headerless_and_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="flowlens-csv-")
    with open(os.path.join(folder, "lines.csv"), "w") as fh:
        fh.write("0,tcp,1.5\n7,udp,2\n")
    schema = StructType([StructField("duration", LongType()), StructField("protocol_type", StringType()),
                         StructField("rate", DoubleType())])
    rows = read_headerless_csv(spark, folder, schema).orderBy("duration").collect()
    assert [tuple(r) for r in rows] == [(0, "tcp", 1.5), (7, "udp", 2.0)]
    other = tempfile.mkdtemp(prefix="flowlens-csv-")
    with open(os.path.join(other, "flows.csv"), "w") as fh:
        fh.write("IN_BYTES,PROTOCOL_MAP\nna,tcp\n-,-\n,udp\n12,na\n")
    typed = StructType([StructField("IN_BYTES", LongType()), StructField("PROTOCOL_MAP", StringType())])
    got = [tuple(r) for r in read_with_null_tokens(spark, other, typed).collect()]
    assert sorted(got, key=str) == sorted([(None, "tcp"), (None, None), (None, "udp"), (12, None)], key=str)
