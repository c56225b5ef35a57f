"""Each job on small hand-made lines that exercise its edge cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from textmill.operators.shaping import bucket_by_month, split_key_payload
from textmill.plans import customers, packed, sales, temperatures, tokens, weblogs


def lines_df(spark, texts, file="f"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no long, line string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_segment_balance_bounds_and_rejects(spark):
    # Made-up customer lines for the test.
    texts = [
        "1|a|x|1|p|9000|AUTO|c",        # nation 1: out
        "2|a|x|2|p|9000|AUTO|c",        # nation 2: in
        "3|a|x|14|p|9100|AUTO",         # nation 14: in, no comment
        "4|a|x|15|p|9000|AUTO|c",       # nation 15: out
        "5|a|x|7|p|8000.00|AUTO|c",     # exactly 8000: out
        "6|a|x| 7|p|9000|AUTO|c",       # padded nation: rejected
        "7|a|x|7|p|NaN|AUTO|c",         # NaN balance: rejected
        "8|a|x|7|p|9000||",             # empty segment field dropped: too few fields
        "  9|a|x|+3|p| 9.5e3 |build\t", # padded line, signed nation, scientific balance
    ]
    lines = lines_df(spark, texts)
    got = rows(customers.segment_balance(lines))
    assert got == [("AUTO", 2, 9050.0), ("build", 1, 9500.0)]
    reasons = {r.line_no: r.reason for r in customers.customer_rejects(lines).collect()}
    assert reasons == {6: "bad_nation", 7: "bad_balance", 8: "too_few_fields"}


def test_monthly_token_counts_edge_inputs(spark):
    texts = ["2020-02-30,x", "2020-13-01,x y", "2020-01-01,x,,y,,", "2020-01-01,", "2020-01-01,,",
             '2020-01-01,x"y', "2020-01-01", "soon,x", "2019-3-7 , A,\tA ,b", "2021-05-01,,"]
    lines = lines_df(spark, texts)
    got = {m: json.loads(j) for m, j in tokens.monthly_token_counts(lines).collect()}
    assert got == {
        "2020-03": {"x": 1},
        "2021-01": {"xy": 1},
        "2020-01": {"": 2, "x": 1, "y": 1, 'x"y': 1},
        "2019-03": {"A": 2, "b": 1},
        "2021-05": {},
    }
    text = dict(tokens.monthly_token_counts(lines).collect())
    assert text["2021-05"] == "{}" and text["2020-01"] == '{"":2,"x":1,"x\\"y":1,"y":1}'
    reasons = {r.line: r.reason for r in tokens.dated_token_rejects(lines).collect()}
    assert reasons == {"2020-01-01": "no_separator", "soon,x": "bad_date"}


def test_category_sales_separators_and_rendering(spark):
    # Made-up sale lines for the test.
    texts = [
        "d  t  s  Toys  0.25  cash",
        "d  t  s  Toys  0.25  card",
        "d  t  s  Zero  1.00  cash",
        "d  t  s  Zero  -1.00  cash",
        "d  t  s  Refund  -0.50  cash",
        "d\tt\ts\tToys\t9\tcash",          # single tabs only: too few fields
        "d  t  s  Toys  1,000.00  cash",   # thousands separator: rejected
        "d  t  s  Kids' Shoes  1e3  cash  extra",
        "d  t  s  Café Supplies  2.675  cash",
    ]
    lines = lines_df(spark, texts)
    got = {c: t for c, _, t in sales.category_sales(lines).collect()}
    assert got == {"Toys": ".50", "Zero": ".00", "Refund": "-.50", "Kids' Shoes": "1000.00", "Café Supplies": "2.68"}
    reasons = {r.line_no: r.reason for r in sales.store_sale_rejects(lines).collect()}
    assert reasons == {6: "too_few_fields", 7: "bad_amount"}


def test_yearly_temperature_stats_edges(spark):
    texts = ["2000 , 5", "abc,5", "2000,5.0", "2000,", "1999,2147483647", "1999,2147483647",
             "1939,28", "1939,121", "1939,100", "1939,62", "x,-1", "x,0", "x,0"]
    lines = lines_df(spark, texts)
    got = {r.year: (r.min_temp, r.max_temp, r.avg_text) for r in temperatures.yearly_temperature_stats(lines).collect()}
    assert got == {"2000": (5, 5, "5.00"), "abc": (5, 5, "5.00"), "1999": (2147483647, 2147483647, "2147483647.00"),
                   "1939": (28, 121, "77.75"), "x": (-1, 0, "-.33")}
    reasons = {r.line: r.reason for r in temperatures.temperature_rejects(lines).collect()}
    assert reasons == {"2000,5.0": "bad_temperature", "2000,": "too_few_fields"}
    report = dict(temperatures.yearly_temperature_report(lines).collect())
    assert report["1939"] == "MinMaxAvgWritable{min=28, max=121, avg=77.75}"


def weather_line(date, high, low):
    return " ".join(["10000", date, "-1.0", "2.0", "3.0", high, low] + ["-9999.0"] * 21)


def test_host_request_counts_full_line_match(spark):
    # Made-up access log lines for the test.
    texts = [
        'h1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 10',
        'h1 - - [x] "GET /a HTTP/1.1" 304 -',
        'h1 - u [x] "GET /a HTTP/1.1" 200 1',
        'h1 - - [x] "GET /a HTTP/1.1" 200 1 "-" "ua"',
        'h2 - - [x] "GET /a" 200 1',
        'longer-host.example - - [x] "POST /b?q=1 HTTP/1.0" 500 99999999999999999999',
        'h1\t- - [x] "GET /a HTTP/1.1" 200 1',
        'h1 - - [x] "GET /a HTTP/1.1" 200 1 ',
        '',
    ]
    lines = lines_df(spark, texts)
    assert rows(weblogs.host_request_counts(lines)) == [("h1", 1), ("longer-host.example", 1)]
    assert rows(weblogs.path_request_counts(lines)) == [("/a", 1)]
    assert rows(weblogs.access_log_records(lines).select("line_no", "host", "bytes")) == [(1, "h1", 10)]
    reasons = dict(rows(weblogs.access_log_rejects(lines).select("line_no", "reason")))
    assert reasons == {2: "no_match", 3: "no_match", 4: "no_match", 5: "no_match", 6: "no_match",
                       7: "no_match", 8: "no_match", 9: "empty"}


def test_symbol_counts_and_rejects(spark):
    texts = ["M,q0,a,q1;M,q1,b,q2;;M,q2,A,q0;M,q3,ab,q1;M,q4,c,q2; ;M,q5, a,q1;M,q6,b ,q2;M,q7", "", "M,q1,a,q2;"]
    lines = lines_df(spark, texts)
    assert rows(packed.symbol_counts(lines)) == [("a", 2), ("b", 1)]
    rejects = rows(packed.packed_record_rejects(lines).select("line_no", "record_no", "record"))
    assert rejects == [(1, 6, " "), (1, 9, "M,q7")]


def test_split_key_payload_and_bucket_by_month(spark):
    df = lines_df(spark, [" 2020-02-30 , a b,c", "no separator"])
    out = bucket_by_month(split_key_payload(df, "line"), "key")
    assert rows(out.select("key", "payload", "month")) == [("2020-02-30", "ab,c", "2020-03"), (None, None, None)]


def test_access_log_table_and_histogram_json(spark):
    from textmill.operators.shaping import access_log_table, histogram_json

    df = lines_df(spark, ['h - - [t] "GET /x?a=1 HTTP/1.1" 200 7', 'h - - [t] "GET /x" 200 7', ""])
    assert rows(access_log_table(df).select("line_no", "host", "time_text", "method", "path", "bytes")) == [
        (1, "h", "t", "GET", "/x?a=1", 7)]
    maps = spark.createDataFrame([({"b": 2, "a": 1, "é": 3, "B": 4},)], "m map<string,bigint>")
    assert histogram_json(maps, "m").collect()[0].counts_json == '{"B":4,"a":1,"b":2,"é":3}'


def test_very_large_and_very_small_amounts_stay_in_sums(spark):
    # Made-up customer and sale lines for the test.
    lines = lines_df(spark, ["1|A|x|2|p|9000|AUTO|c", "2|B|x|2|p|1000000000000000000|AUTO|c"])
    (row,) = customers.segment_balance(lines).collect()
    assert (row.n_customers, row.avg_balance) == (2, (10**18 + 9000) / 2)
    assert customers.nation_balance_stats(lines).first().avg_balance == (10**18 + 9000) / 2
    assert customers.segment_balance_totals(lines).first().total_text == "1000000000000009000.00"
    sold = lines_df(spark, ["2024-01-01  10:00  S  Toys  200000000000000000000  Visa", "2024-01-01  10:00  S  Pins  0.00500000000001  Visa"])
    for job in (sales.category_sales, sales.category_payment_totals, sales.monthly_category_sales):
        assert {r.category: r.total_text for r in job(sold).collect()} == {"Toys": "200000000000000000000.00", "Pins": ".01"}
    assert sales.store_sales_totals(sold).first().total == 2e20


def test_amount_beyond_exact_sums_stops_the_job_and_names_its_line(spark):
    lines = lines_df(spark, ["2024-01-01  10:00  S  Toys  1e30  Visa"])
    with pytest.raises(Exception, match="1e30.*f, line 1"):
        sales.category_sales(lines).collect()
