"""CSV splitting and strict casts agree with Python's csv module and the type rules."""

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from golden import lines_frame
from paymart.functions import parse_fields, strict_date, strict_double, strict_long, strict_timestamp
from paymart.operators import validate
from paymart.specs import RATES, TRANSACTIONS

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"0-9é')), max_size=6)


def write_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=1, max_size=20))
def test_split_matches_python_csv(spark, rows):
    lines = [write_line(r) for r in rows] + [""]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r.v for r in df.select(parse_fields(F.col("line")).alias("v")).collect()]
    expected = [[x if x != "" else None for x in next(csv.reader([line]), [])] for line in lines]
    assert got == expected


def test_strict_casts(spark):
    df = spark.createDataFrame(
        [
            ("5", "2022-10-01 23:59:59", "2022-10-01", "1.5"),
            (" 5", "2022-10-01T23:59:59", "2022/10/01", "NaN"),
            ("+5", "2022-02-30 00:00:00", "2022", "1,5"),
            ("1.0", "2022-10-01 1:02:03", "2022-13-01", "Infinity"),
            ("1e3", "", "", "-0.25"),
            ("9223372036854775808", None, None, "1e3"),
            ("-007", None, None, ".5"),
        ],
        "i string, t string, d string, x string",
    )
    rows = df.select(
        strict_long(F.col("i")).alias("i"),
        strict_timestamp(F.col("t")).alias("t"),
        strict_date(F.col("d")).alias("d"),
        strict_double(F.col("x")).alias("x"),
    ).collect()
    assert [r.i for r in rows] == [5, None, None, None, None, None, -7]
    assert [r.t for r in rows] == [dt.datetime(2022, 10, 1, 23, 59, 59)] + [None] * 6
    assert [r.d for r in rows] == [dt.date(2022, 10, 1)] + [None] * 6
    assert [r.x for r in rows] == [1.5, None, None, None, -0.25, 1000.0, 0.5]


HEADER = ",".join(TRANSACTIONS.file_order)


def test_reject_order_and_byte_limits(spark):
    # Invented lines: a 31-byte country, a 16-character country of 32 UTF-8 bytes,
    # a quoted comma, a leading-zero code and the literal text NA.
    long_country = "x" * 31
    accented = "é" * 16
    text = "\n".join(
        [
            HEADER,
            f"o1,1,2,410,{long_country},done,t,5,2022-10-01 00:00:00",
            f"o2,1,2,410,{accented},done,t,5,2022-10-01 00:00:00",
            'o3,1,2,036,"north, upper",done,t,5,2022-10-01 00:00:00',
            "o4,1,2,036,NA,done,t,5,2022-10-01 00:00:00",
            f"o5,abc,2,410,{long_country},done,t,5,2022-10-01 00:00:00",
            "o6,1,2,410,north,done,t,5,2022-10-01 00:00:00,extra",
        ]
    )
    parsed = validate.parse_lines(lines_frame(spark, {"transactions_batch_1.csv": text}), TRANSACTIONS)
    outcomes = {r.operation_id or r.raw_record[:2]: (r.reason, r.column_name) for r in parsed.collect()}
    assert outcomes["o1"] == ("too_long", "country")
    assert outcomes["o2"] == ("too_long", "country")
    assert outcomes["o3"] == (None, None)
    assert outcomes["o4"] == (None, None)
    assert outcomes["o5"] == ("bad_cast", "account_number_from")
    assert outcomes["o6"] == ("field_count", None)
    good = {r.operation_id: r for r in validate.good_rows(parsed, TRANSACTIONS).collect()}
    assert good["o3"].country == "north, upper" and good["o3"].currency_code == "036"
    assert good["o4"].country == "NA"


def test_rate_lines_file_order(spark):
    text = "currency_code,currency_code_with,date_update,currency_with_div\n036,430,2022-10-01,0.5\n036,430,2022-10-01,NaN"
    parsed = validate.parse_lines(lines_frame(spark, {"currencies_history.csv": text}), RATES).collect()
    assert (parsed[0].currency_code, parsed[0].currency_with_div, parsed[0].date_update) == ("036", 0.5, dt.date(2022, 10, 1))
    assert (parsed[1].reason, parsed[1].column_name) == ("bad_cast", "currency_with_div")
