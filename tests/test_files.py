"""Text deliveries, on small files with made-up rows."""

from pyspark.sql import functions as F

from venuecast.sources.files import load_review_csv, load_reviewer_lines

HEADER = "review_id,user_id,business_id,stars,date,text,useful,funny,cool,landed_at\n"


def test_review_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes((
        HEADER
        + 'r1,u1,b1,4.5,2020-01-01,"two\nlines, ""quoted""\r\nand \\ a \t tab ",1,0,NA,2020-01-02 03:04:05.000006\n'
        + 'r1,u1,b1,4.5,2020-01-01,"two\nlines, ""quoted""\r\nand \\ a \t tab ",1,0,NA,2020-01-02 03:04:05.000006\n'
        + 'r2,NA,b1,NA,,"",NA,0,0,NA\n'
        + 'r3,"NA",b1,1.0, 2020 , \U0001f600�,2,0,0,2020-01-02 03:04:05.000000\n').encode())
    (tmp_path / "b.csv").write_text(HEADER)
    rows = sorted(map(tuple, load_review_csv(spark, str(tmp_path)).withColumn("landed_at", F.unix_micros("landed_at")).collect()))
    first = ("r1", "u1", "b1", 4.5, "2020-01-01", 'two\nlines, "quoted"\r\nand \\ a \t tab ', 1, 0, None, 1577934245000006)
    assert rows == [first, first, ("r2", None, "b1", None, None, None, None, 0, 0, None),
                    ("r3", None, "b1", 1.0, " 2020 ", " \U0001f600�", 2, 0, 0, 1577934245000000)]


def test_reviewer_lines(spark, tmp_path):
    long_list = ", ".join(["friend"] * 50_000)
    good = ['{"user_id":"u1","name":" A\\n\\u00e9 ","fans":9007199254740993,"friends":"None","average_stars":4}',
            '{"unknown":[1,{"x":2}],"friends":"' + long_list + '","name":"","user_id":"u2","review_count":null}',
            "{}"]
    bad = ["{", "not json", "[1, 2]", '{"user_id":"u3","name":"cut', ""]
    (tmp_path / "in.json").write_text("\n".join(good + bad) + "\n")
    found = load_reviewer_lines(spark, str(tmp_path / "in.json"), str(tmp_path / "damaged"))
    rows = {r.user_id: tuple(r)[1:] for r in found.collect()}
    assert rows == {"u1": (" A\né ", None, None, 9007199254740993, "None", 4.0),
                    "u2": ("", None, None, None, long_list, None), None: (None,) * 6}
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "damaged")).collect()) == sorted(bad)
