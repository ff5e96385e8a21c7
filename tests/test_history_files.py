"""Numbering the lines of raw history files split across many tasks."""

from roadspeed.sources import history as hist


def test_line_numbers_survive_splits(spark, workdir):
    # made-up history files: byte-order mark, CRLF endings, a stray CR inside a line
    header = "\ufeffTIME;REGION_ID;BUS COUNT;NUMBER OF READS;SPEED\r\n"
    body = "".join(f"01/{1 + i % 28:02d}/2016 0{i % 9 + 1}:00:00 AM;{i % 7};{i % 5};{i};{i % 40}.5\r\n"
                   for i in range(3000))
    files = {
        "a.csv": header + body + "02/01/2016 01:00:00 AM;1;2;3;4.5\r;0\r\n\n",
        "b.csv": "TIME,REGION_ID,BUS COUNT,NUMBER OF READS,SPEED\n" + body.replace(";", ","),
    }
    for name, text in files.items():
        with open(f"{workdir}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = hist.read_history_files(spark, [f"{workdir}/a.csv", f"{workdir}/b.csv"])
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {}
    for name, text in files.items():
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        for i, line in enumerate(parts):
            # the text reader drops a byte-order mark at the start of a file
            expected[(name, i)] = line[1:] if i == 0 and line.startswith("\ufeff") else line
    assert got == expected
