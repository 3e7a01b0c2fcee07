"""CSV parsing of made-up lines, including malformed ones."""


from clickcast import cli
from clickcast.schema import default_roles, struct_of
from clickcast.session import new_work_dir
from clickcast.sources import csv_text
from clickcast.sources.csv_files import read_csv, read_lines, write_csv, write_single_csv

COLS = [("id", "string"), ("n", "int"), ("s", "string")]


def _lines(spark, file, texts):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)],
                                 "file string, line_no bigint, text string")


def test_positional_reader(spark):
    # Made-up lines exercising quoting, carriage returns, blank, short and long rows and bad integers.
    lines = _lines(spark, "train/a.csv", [
        "whatever,header,names", '1,7,"x,y"\r', "   ", "2,12a,b", "3", "4,-5,c,extra", "5,,d", "6, 7,e",
        "7,2147483648,f", "8,0x1F,g", "9,+7,h"])
    got = csv_text.positional_rows(lines, "train/", COLS).collect()
    assert [tuple(r) for r in got] == [
        ("1", 7, "x,y"), ("2", None, "b"), ("3", None, None), ("4", -5, "c"), ("5", None, "d"),
        ("6", None, "e"), ("7", None, "f"), ("8", None, "g"), ("9", None, "h")]


def test_only_an_opening_quote_protects_commas(spark):
    # Made-up lines with stray, doubled and unclosed quotes.
    texts = ['1,5" tube,x', '"a,b",c', '"say ""hi"", you",,', 'x,"open,y', '"a"b,c', ',', '""', 'p,"q,r" ,s']
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(csv_text.split_fields(rows["text"])).collect()] == [
        ["1", '5" tube', "x"], ["a,b", "c"], ['say "hi", you', "", ""], ["x", '"open', "y"], ['"a"b', "c"], ["", ""], [""],
        ["p", '"q', 'r" ', "s"]]


def test_strict_reader_binds_by_header_and_quarantines(spark):
    lines = _lines(spark, "train/b.csv", ["s,id,n", "x,1,5", "y,,6", "z,3,1e3", "w,4", "v,5,7,8", ""]) \
        .unionByName(_lines(spark, "train/c.csv", ["id,n", "1,2"]))
    parsed = csv_text.strict_parse(lines, "train/", COLS)
    valid = [tuple(r) for r in csv_text.valid_rows(parsed, COLS).collect()]
    assert valid == [("train/b.csv", 2, "1", 5, "x")]
    bad = {(r["file"], r["line_no"]): (r["reason"], r["column"]) for r in csv_text.quarantine(parsed).collect()}
    assert bad == {("train/b.csv", 3): ("empty_id", None), ("train/b.csv", 4): ("bad_integer", "n"),
                   ("train/b.csv", 5): ("field_count", None), ("train/b.csv", 6): ("field_count", None),
                   ("train/c.csv", 2): ("bad_header", None)}


def test_header_positions(spark):
    lines = _lines(spark, "train/d.csv", ["n,id,s"])
    r = csv_text.header_positions(lines, "train/", COLS).first()
    assert (r["names_ok"], r["order_ok"], r["pos_id"], r["pos_n"], r["pos_s"]) == (True, False, 1, 0, 2)


def test_single_part_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("18446744073709551615", 1), ("2", None), ("3", 3)], "id string, hour int")
    out = str(tmp_path / "out")
    write_single_csv(df.repartition(3), out)
    write_single_csv(df.repartition(3), out)
    parts = [p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv")]
    assert len(parts) == 1 and parts[0].read_text().splitlines()[0] == "id,hour"
    back = read_csv(spark, out, struct_of([("id", "string"), ("hour", "int")]))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_round_trip_tells_empty_from_null(spark):
    rows = [("", None, 1), (None, "", None), (" a ", 'x,"y"\nz', 2), ("\\N", "Ünï", 3)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    path = new_work_dir(spark, "round-trip")
    write_csv(df, path)
    assert sorted(map(str, read_csv(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))


def test_only_one_carriage_return_goes_and_integers_end_with_a_digit(spark):
    # Made-up lines with carriage returns within and at the end of fields.
    lines = _lines(spark, "train/a.csv", ["id,n,s\r", "1,12\r,a", "2,12,a\r\r", "3,12,a\r", " \r"])
    got = csv_text.positional_rows(lines, "train/", COLS).collect()
    assert [tuple(r) for r in got] == [("1", None, "a"), ("2", 12, "a\r"), ("3", 12, "a")]
    parsed = csv_text.strict_parse(lines, "train/", COLS)
    assert [(r.line_no, r.reason, r.column) for r in csv_text.quarantine(parsed).collect()] == [(2, "bad_integer", "n")]


def test_line_numbers_of_files_read_in_several_splits(spark, tmp_path):
    """Made-up files of lines that hold their own number."""
    for name, count in (("a.csv", 5000), ("b.csv", 1), ("c.csv", 900)):
        (tmp_path / name).write_text("".join(f"{i} {'x' * (i % 37)}\n" for i in range(1, count + 1)))
    settings = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        rows = read_lines(spark, str(tmp_path), "train/").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 5901
    assert all(r.file.startswith("train/file:") and r.text.split(" ")[0] == str(r.line_no) for r in rows)


def _impressions_csv(path, rows, with_click):
    """Made-up impressions whose site alone decides the click."""
    columns = [n for n, _ in default_roles().columns if with_click or n != "click"]
    with open(path, "w") as out:
        out.write(",".join(columns) + "\n")
        for i in rows:
            site = "good" if i % 3 == 0 else "bad"
            values = {"id": str(i), "click": str(int(site == "good" and i % 2 == 0)), "site_id": site, "hour": "26102100"}
            out.write(",".join(values.get(c, "7" if c[0] == "C" or c.endswith(("pos", "type")) else "v") for c in columns) + "\n")


def test_command_line_from_folders_to_one_result_part(spark, tmp_path):
    (tmp_path / "in").mkdir(), (tmp_path / "new").mkdir()
    _impressions_csv(tmp_path / "in" / "1.csv", range(600), True)
    with open(tmp_path / "in" / "1.csv", "a") as out:
        out.write("short,line\n")
    _impressions_csv(tmp_path / "new" / "1.csv", range(1000, 1030), False)
    assert cli.main(["--train", str(tmp_path / "in"), "--test", str(tmp_path / "new")]) == 1
    result = tmp_path / "result"
    assert cli.main(["--train", str(tmp_path / "in"), "--test", str(tmp_path / "new"), "--result", str(result)]) == 0
    parts = [p for p in result.iterdir() if p.name.startswith("part-")]
    lines = parts[0].read_text().splitlines()
    assert len(parts) == 1 and lines[0] == "id,click" and len(lines) == 31
    chance = {int(i): float(p) for i, p in (line.split(",") for line in lines[1:])}
    assert all(p > 0.4 if i % 3 == 0 else p < 0.05 for i, p in chance.items())
    rejected = spark.read.parquet(f"{result}_quarantine").collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(602, "field_count")]
