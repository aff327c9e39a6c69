"""Texts keep every character, and whole-value tests mean the whole value."""

import json

import pytest
from pyspark.sql import functions as F

from meshlens.functions.labels import full_match, glob_regex
from meshlens.operators import labels as L, requests as R, series
from meshlens.sources import exposition, proxy_logs

# Made-up texts that hold line ends other than the newline that parts lines.
ODD = ["a\rb", "a\r", "a\u0085b", "a b", " ", "a\tb"]


@pytest.mark.parametrize("value", ODD)
def test_label_values_survive(spark, value):
    body = f'm{{k="{value}"}} 1\nm{{k="{value}"}}2'
    pages = spark.createDataFrame([(1, "j", "t", 200, body)], "scrape_id long, job string, target string, status_code int, body string")
    samples, rejects = exposition.scrape_samples_from_pages(pages.withColumn("scraped_at", F.lit("2026-05-04").cast("timestamp")))
    found = [(json.loads(r.labels)["k"], r.value) for r in samples.filter("metric = 'm'").orderBy("line_no").collect()]
    assert found == [(value, 1.0), (value, 2.0)] and rejects.count() == 0


@pytest.mark.parametrize("value", ODD)
def test_log_messages_survive(spark, value):
    time = "2026-05-04T10:00:00.5Z"
    entry = json.dumps({"level": "info", "time": time, "scope": "s", "msg": value})
    lines = [f"{time}\tinfo\ts\t{value}", entry, entry + " trailing", entry + "}", entry + "," + entry, "{} {}"]
    df = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id long, file string, line string")
    rows = proxy_logs.parse_lines(df).orderBy("line_id").collect()
    assert [r.message for r in rows[:2]] == [value] * 2
    assert [r.kind for r in rows] == ["entry"] * 2 + ["reject"] * 4


def test_a_final_newline_is_part_of_the_value(spark):
    df = spark.createDataFrame([("cart",), ("cart\n",)], "v string").withColumn("m", F.create_map(F.lit("k"), F.col("v")))
    tests = [full_match("v", "cart"), F.col("v").rlike(glob_regex("ca*t")), L.relabel_keep(F.col("m"), ["k"], "cart"),
             L.relabel_replace(F.col("m"), ["k"], "cart", "n", "x")["n"].isNotNull(), F.size(L.relabel_labeldrop(F.create_map("v", F.lit("x")), "cart")) == 0]
    assert [list(map(bool, r)) for r in df.select(*tests).collect()] == [[True] * 5, [False] * 5]


def test_thousands_of_rules(spark):
    rules = [(i, i % 7, f"h{i % 50}", "a" if i % 3 else None, f"/p{i % 11}.*" if i % 2 else None, json.dumps({"x": str(i % 4)}) if i % 5 == 0 else None, float(i), None)
             for i in range(5000)]
    requests = [(i, f"h{i % 60}", "ab"[i % 2], f"/p{i % 13}" + "\n" * (i % 9 == 0) if i % 10 else None, json.dumps({"x": str(i % 6)})) for i in range(300)]

    def first(host, app, path, headers):
        for rule in sorted(rules, key=lambda r: (r[1], r[0])):
            prefix = rule[4] and rule[4][:-2]
            if (rule[2] == host and rule[3] in (None, app) and (not prefix or path and path.startswith(prefix) and "\n" not in path)
                    and (not rule[5] or json.loads(rule[5])["x"] == json.loads(headers)["x"])):
                return rule[0]

    ru = spark.createDataFrame(rules, "rule_id int, priority int, host string, source_app string, uri_regex string, headers string, delay_ms double, abort_status int")
    rq = spark.createDataFrame(requests, "request_id long, host string, source_app string, path string, headers string")
    got = {r.request_id: r.rule_id for r in R.match_rules(rq, ru).collect()}
    assert got == {r[0]: first(*r[1:]) for r in requests}


def test_one_target_for_each_group_and_quantile(spark, monkeypatch):
    seen = []
    locate = series._locate

    def counted(counts, part, order, targets, k):
        seen.append(targets.count())
        return locate(counts, part, order, targets, k)

    monkeypatch.setattr(series, "_locate", counted)
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 1.7).alias("v"))
    assert series.exact_quantiles(df, ["g"], "v", {"a": 0.5, "b": 0.9}).count() == 3
    assert seen == [6, 6, 6]
