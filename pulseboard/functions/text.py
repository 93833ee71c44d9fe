"""Fixed text layouts of the ranking reports and login alerts.

The layouts, labels and rule lengths below are the project's published
output format and must stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Item report: 35 "=" rule, header label 时间 ("time") with a full-width colon
# and two spaces, one line per rank "No{rank}商品:{item}浏览量:{count}"
# (商品 = item, 浏览量 = views), closed by a 24 "=" rule.
ITEM_REPORT_OPEN = "=" * 35 + "\n"
ITEM_REPORT_HEADER = "时间：  "
ITEM_REPORT_ENTRY = "No%d商品:%d浏览量:%d\n"
ITEM_REPORT_CLOSE = "=" * 24 + "\n"

# URL report: 36 "=" rule, header 时间 with an ASCII colon and one space, one
# line per rank "No{rank}:  URL={url}  流量={count}" (流量 = traffic),
# closed by a 36 "=" rule and a blank line.
URL_REPORT_OPEN = "=" * 36 + "\n"
URL_REPORT_HEADER = "时间: "
URL_REPORT_ENTRY = "No%d:  URL=%s  流量=%d\n"
URL_REPORT_CLOSE = "=" * 36 + "\n\n"

# Alert messages: both mean "failed twice in a row". The burst and
# consecutive detectors share the first; the anchored detector uses the second.
BURST_MESSAGE = "连续失败两次"
CONSECUTIVE_MESSAGE = "连续失败两次"
ANCHORED_MESSAGE = "连续两次登录失败"

_REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def utc_wall_clock(ts: Column) -> Column:
    """Render an instant as UTC ``yyyy-MM-dd HH:mm:ss.S``, whatever the session zone.

    Years past 9999 are written with all their digits and no sign.
    """
    seconds = F.unix_seconds(ts)
    days = F.floor(seconds / 86400).cast("int")
    rest = seconds - days.cast("long") * 86400
    ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)")
    )
    return F.regexp_replace(F.date_format(ntz, _REPORT_TIME_FORMAT), r"^\+", "")


def _report(
    ranking: DataFrame, key: str, count: str, opening: str, header: str, entry: str, closing: str
) -> DataFrame:
    entries = ranking.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(key), F.col(count)))).alias(
            "_entries"
        )
    )
    body = F.array_join(
        F.transform(
            F.col("_entries"), lambda e: F.format_string(entry, e["rank"], e[key], e[count])
        ),
        "",
    )
    report = F.concat(
        F.lit(opening), F.lit(header), utc_wall_clock(F.col("window_end")), F.lit("\n"),
        body, F.lit(closing),
    )
    return entries.select("window_end", report.alias("report"))


def item_report(ranking: DataFrame) -> DataFrame:
    """One item report block per window end of a top-N item ranking."""
    return _report(
        ranking, "item_id", "view_count",
        ITEM_REPORT_OPEN, ITEM_REPORT_HEADER, ITEM_REPORT_ENTRY, ITEM_REPORT_CLOSE,
    )


def url_report(ranking: DataFrame) -> DataFrame:
    """One traffic report block per window end of a top-N URL ranking."""
    return _report(
        ranking, "url", "request_count",
        URL_REPORT_OPEN, URL_REPORT_HEADER, URL_REPORT_ENTRY, URL_REPORT_CLOSE,
    )


def write_reports(reports: DataFrame, path: str, close: str) -> None:
    """Write report blocks that end in ``close`` as UTF-8 text, exactly as rendered, one after another."""
    # The writer puts the closing rule back after each block.
    body = F.expr(f"left(report, length(report) - {len(close)})")
    reports.select(body.alias("value")).write.mode("overwrite").option("lineSep", close).text(path)


def read_url_reports(spark: SparkSession, path: str) -> DataFrame:
    """Traffic report text as rows again: ``window_end, rank, url, request_count``."""
    blocks = spark.read.option("lineSep", URL_REPORT_CLOSE).text(path)
    printed = F.split(F.regexp_extract("value", URL_REPORT_HEADER + r"([0-9: .-]+)\n", 1), "[^0-9]")
    end = F.make_timestamp(*(printed[i].cast("int") for i in range(6)), F.lit("UTC"))
    # A URL holds no space, so two spaces always end it.
    entry = r"No([0-9]+):  URL=([^ ]*)  流量=([0-9]+)\n"
    entries = blocks.select(
        end.alias("window_end"), F.explode(F.regexp_extract_all("value", F.lit(entry), F.lit(0))).alias("_entry"))
    return entries.select(
        "window_end",
        F.regexp_extract("_entry", entry, 1).cast("int").alias("rank"),
        F.regexp_extract("_entry", entry, 2).alias("url"),
        F.regexp_extract("_entry", entry, 3).cast("long").alias("request_count"),
    )


def alert_line(first_time: Column, last_time: Column, message: str) -> Column:
    """``{first},{last},{message}`` with epoch-second integers."""
    return F.concat_ws(",", first_time.cast("string"), last_time.cast("string"), F.lit(message))
