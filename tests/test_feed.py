"""Feed-line validation against a plain-Python statement of the same rules, on made-up lines."""

import datetime
import re

from tabml.plans import ingest
from tabml.sources import feed

HEADER = feed.FEED_HEADER
GOOD = "20000000526,4001548,2024-12-18 03:36:46,0.39,Ideal,H,SI2,61.7,54,653,4.71,4.72,2.91"

# Made-up feed lines covering each rule: good, quoted, carriage return, NA and
# empty fields, junk numbers, short and long lines, bad ids and times, headers.
LINES = [
    HEADER,
    GOOD,
    GOOD,
    '20000000527,4001548,2024-12-18 03:36:47,0.40,"Very Good","H","SI2",61.7,54,653,4.71,4.72,2.91',
    GOOD.replace("2.91", "2.91\r"),
    "",
    "\r",
    "20000000528,,2024-12-18 03:36:46,NA,ideal ,H,SI2,61.7,54,653,4.71,4.72,",
    "20000000529,4001548,2024-12-18 03:36:46,0.71ct,Ideal,H,SI2,61.7,54,653,4.71,4.72,2.91",
    "20000000530,4001548,2024-12-18 03:36:46,0.39,Ideal,H,SI2,62.1?,54,653,4.71,4.72,2.91",
    "20000000531,4001548,2024-12-18 03:36:46,0.39,Ideal,H",
    GOOD + ",a long note about the stone",
    "NA,4001548,2024-12-18 03:36:46,0.39,Ideal,H,SI2,61.7,54,653,4.71,4.72,2.91",
    "20000000532,4001548,,0.39,Ideal,H,SI2,61.7,54,653,4.71,4.72,2.91",
    "20000000533,4001548,2024-12-18T03:36:46,0.39,Ideal,H,SI2,61.7,54,653,4.71,4.72,2.91",
    "20000000534,4001548,2024-12-18 03:36:46,0.39,Ideal,H,SI2,61.7,54,653.5,4.71,4.72,2.91",
    "2000000053x,4001548,2024-12-18 03:36:46,0.39,Ideal,H,SI2,61.7,54,653,4.71,4.72,2.91",
    HEADER,
    "listing_id,dealer_id,listed_at,carat",
    "20000000535,4.5,2024-12-18 03:36:46,0.39,NA,NA,,61.7,54,,4.71,4.72,2.91",
]

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def expected(file_name, line_no, line):
    """(good, row) for one line, or None when the line is skipped."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == "" or text == HEADER:
        return None
    fields = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in text.split(",")]
    if len(fields) != 13:
        return (False, None)
    row = {}
    for name, value in zip(feed.FEED_COLUMNS, fields):
        kind = feed.FEED_TYPES[name]
        if value in ("", "NA"):
            if name in ("listing_id", "listed_at"):
                return (False, None)
            row[name] = None
        elif kind in ("bigint", "int"):
            if not INT.match(value):
                return (False, None)
            row[name] = int(value)
        elif kind == "double":
            if not DEC.match(value):
                return (False, None)
            row[name] = float(value)
        elif kind == "timestamp":
            if not TS.match(value):
                return (False, None)
            row[name] = datetime.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        else:
            row[name] = value
    return (True, (file_name, line_no, *[row[c] for c in feed.FEED_COLUMNS]))


def test_validation_matches_rules(spark):
    name = "feed/2024-12-19/listings_20241219_00000000.csv"
    rows = [(name, i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    checked = feed.validate_lines(lines)
    good = sorted(tuple(r) for r in feed.good_lines(checked).collect())
    bad = sorted((r.file_name, r.line_no) for r in feed.quarantined_lines(checked).collect())

    want_good, want_bad = [], []
    for f, n, line in rows:
        verdict = expected(f, n, line)
        if verdict is None:
            continue
        if verdict[0]:
            want_good.append(verdict[1])
        else:
            want_bad.append((f, n))
    assert good == sorted(want_good)
    assert bad == sorted(want_bad)
    assert len(good) >= 5 and len(bad) >= 8


def test_every_kept_line_lands_in_exactly_one_table(spark, sf_small):
    from tabml.plans.ingest import feed_lines

    checked = feed.validate_lines(feed_lines(spark, sf_small))
    good = feed.good_lines(checked).select("file_name", "line_no")
    bad = feed.quarantined_lines(checked).select("file_name", "line_no")
    assert good.intersect(bad).count() == 0
    assert good.count() + bad.count() == checked.count()


def test_lines_of_files_numbers_lines_from_one(spark):
    # Made-up whole-file rows as the streaming reader yields them.
    files = spark.createDataFrame(
        [("file:///data/in/feed/2024-01-02/a.csv", HEADER + "\n" + GOOD + "\r\n\n" + GOOD + "\n")], "path string, value string"
    )
    lines = feed.lines_of_files(files, "/data/in").collect()
    assert [(r.file_name, r.line_no) for r in lines][:4] == [("feed/2024-01-02/a.csv", i) for i in (1, 2, 3, 4)]
    assert lines[1].line == GOOD + "\r"


def test_quarantine_report_counts_every_bad_line_once(spark, sf_small):
    report = ingest.quarantine_report(spark, sf_small).collect()
    ingest.csv_listing_ingest(spark, sf_small).count()
    assert sum(r["lines"] for r in report) == ingest.quarantine(spark, sf_small).count() > 0
    assert {r["reason"] for r in report} <= {"field_count", *feed.FEED_COLUMNS}


def test_scan_takes_only_plain_numbers_for_decimals(spark, tmp_path):
    # Made-up fields, some of which Java alone would read as numbers.
    fields = {"0.7": 0.7, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0, "0.7d": None, "NaN": None, "Infinity": None, "0x1p3": None, " 1": None, "": None}
    lines = [GOOD.replace("0.39", field) for field in fields]
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *lines]))
    rows = feed.scan_csv(spark, str(tmp_path)).collect()
    assert [r.carat for r in rows] == list(fields.values())
    assert {(r.listing_id, r.price, r.z) for r in rows} == {(20000000526, 653, 2.91)}


def test_validation_splits_a_line_once(spark, sf_small):
    plan = ingest.quarantine_report(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    # One split for lines with quotes and one for the others.
    assert plan.count("split(") == 2
