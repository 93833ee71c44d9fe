"""Line parsers: accepted and rejected forms of the three raw formats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.parsing import java_trim, padded_number, strict_long
from pulseboard.sources.formats import parse_access_log, parse_behavior, parse_login

UTC = dt.timezone.utc


def parsed(spark, parse, lines):
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")
    return {r["line"]: r for r in parse(df).collect()}


@pytest.mark.parametrize("line,accepted", [
    ("1,10,1,pv", False),
    ("user,item,category,behavior,ts", False),
    ("1,10,2147483648,pv,1704067200", False),
    ("1,10,1,pv,1704067200,extra", True),
    ("1,10,1,PV,1704067200", True),
    ("", False),
    ("1,10,1,pv,1704067200.0", False),
    ("1;10;1;pv;1704067200", False),
    (" 1 , 10 ,1,\tpv ,1704067200\r", True),
    ("1,10,,pv,1704067200", False),
    ("1,10,1,,1704067200", True),
    ("1,10,1,pv,1704067200,,", True),
    ("1,10,1,pv,,", False),
    ("+1,-10,1,pv,1704067200", True),
    ("99999999999999999999,10,1,pv,1704067200", False),
    ("１,10,1,pv,1704067200", False),
])
def test_behavior_lines(spark, line, accepted):
    row = parsed(spark, parse_behavior, [line])[line]
    assert row["accepted"] is accepted


def test_behavior_fields(spark):
    row = parsed(spark, parse_behavior, [" 1 , 10 ,7,\tpv ,1704067200\r"])[" 1 , 10 ,7,\tpv ,1704067200\r"]
    assert (row["user_id"], row["item_id"], row["category_id"], row["behavior"]) == (1, 10, 7, "pv")
    assert row["event_time"].astimezone(UTC) == dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.mark.parametrize("line,accepted", [
    ("192.0.2.1 - - 01/01/2024:00:00:00 +0000 GET /a", True),
    ("192.0.2.1 - - 01/Jan/2024:00:00:00 +0000 GET /a", False),
    ("192.0.2.1 - - 31/02/2024:00:00:00 +0000 GET /a", False),
    ("192.0.2.1 - - 31/06/2024:00:00:00 +0000 GET /a", False),
    ("192.0.2.1 - - [01/01/2024:00:00:00 +0000] GET /a", False),
    ("192.0.2.1 - - 01/01/2024:24:00:00 +0000 GET /a", False),
    ("192.0.2.1 - - 1/01/2024:00:00:00 +0000 GET /a", False),
    ("192.0.2.1 - - 01/01/2024:00:00:00 +0000 GET", False),
    ("192.0.2.1 - - 01/01/2024:00:00:00 +0000 GET  ", False),
    ("192.0.2.1  - 01/01/2024:00:00:00 +0000 GET /a", True),
    ("192.0.2.1 -  - 01/01/2024:00:00:00 +0000 GET /a", False),
    ("192.0.2.1 - - 01/01/2024:00:00:00 +0000 get /a 200 512", True),
    ("192.0.2.1 - - 01/01/2024:00:00:00 +0000 GET /a\r", True),
    ("", False),
])
def test_access_lines(spark, line, accepted):
    assert parsed(spark, parse_access_log, [line])[line]["accepted"] is accepted


def test_access_fields_ignore_zone(spark):
    line = "10.3.7.9 bob - 05/06/2024:13:04:55 +0800 get /tags/café?q=1\r"
    row = parsed(spark, parse_access_log, [line])[line]
    assert (row["ip"], row["user_id"], row["method"], row["url"]) == (
        "10.3.7.9", "bob", "get", "/tags/café?q=1")
    assert row["event_time"].astimezone(UTC) == dt.datetime(2024, 6, 5, 13, 4, 55, tzinfo=UTC)


@pytest.mark.parametrize("line,accepted,event_type", [
    ("1,192.0.2.1,fail,1558430842", True, "fail"),
    ("1,192.0.2.1, fail,1558430842", True, " fail"),
    ("1, 192.0.2.1,fail,1558430842", True, "fail"),
    ("1,192.0.2.1,fail, 1558430842", False, None),
    ("1,192.0.2.1,fail,1558430842\r", False, None),
    ("1,192.0.2.1,fail,1558430842.0", False, None),
    ("1,,fail,1558430842", True, "fail"),
    ("1,192.0.2.1,fail,1558430842,extra", True, "fail"),
    ("1,192.0.2.1,fail", False, None),
    (" 1,192.0.2.1,fail,1558430842", False, None),
    ("", False, None),
])
def test_login_lines(spark, line, accepted, event_type):
    row = parsed(spark, parse_login, [line])[line]
    assert row["accepted"] is accepted
    if accepted:
        assert row["event_type"] == event_type


@pytest.mark.parametrize("line,fields", [
    ("a,,b,,", ["a", "", "b"]),
    (",,,", []),
    ("", [""]),
    (",a", ["", "a"]),
    ("a", ["a"]),
    (" , ", [" ", " "]),
    (None, None),
])
def test_split_fields(spark, line, fields):
    from pyspark.sql import functions as F

    from pulseboard.functions.parsing import split_fields

    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields(F.col("line"), ",").alias("f")).first()["f"] == fields


def test_padded_numbers_are_those_of_trimmed_texts(spark):
    pads = [chr(c) for c in [*range(0xA2), 0x2003, 0x3000, 0xFEFF]]
    texts = [a + n + b for n in ("-7", "+12", "2147483648", "9223372036854775808", "", "1 2", "- 3", "4.0") for p in pads for a, b in ((p, ""), ("", p), (p + " ", "\t" + p))]
    text = F.col("text")
    found = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select(
        strict_long(java_trim(text)).alias("trimmed"), padded_number(text, "bigint").alias("long"), padded_number(text, "int").alias("int")
    ).collect()
    assert all(r.long == r.trimmed for r in found)
    assert all(r.int == (r.long if r.long is not None and -(2**31) <= r.long < 2**31 else None) for r in found)
    assert sum(r.long is not None for r in found) > 3 * 33 * 3
