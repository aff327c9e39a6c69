"""Parsers on the real tables against line-by-line Python readers."""

import json
import math
import os
import re
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meshlens.plans import ingest_jobs


def parse_time(text):
    if not isinstance(text, str) or not re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z$", text):
        return None
    try:
        whole, frac = text[:-1].split(".")
        base = datetime.strptime(whole, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
        return int(base.timestamp()) * 1_000_000 + int((frac + "000000")[:6])
    except ValueError:
        return None


def read_line(line):
    """(ts micros, level, scope, message) of an entry line, or None."""
    if line.startswith("{"):
        try:
            j = json.loads(line)
        except ValueError:
            return None
        if not isinstance(j, dict) or any(not isinstance(j.get(k), str) for k in ("level", "time", "scope", "msg")):
            return None
        ts = parse_time(j["time"])
        return None if ts is None else (ts, j["level"].lower(), j["scope"], j["msg"])
    parts = line.split("\t", 3)
    if len(parts) < 4 or "\t" in "".join(parts[:3]):
        return None
    ts = parse_time(parts[0])
    return None if ts is None else (ts, parts[1].lower(), parts[2], parts[3])


def test_proxy_logs_against_replay(spark, small):
    logs = pd.read_parquet(os.path.join(small, "proxy_logs.parquet")).sort_values(["file", "line_id"])
    entries, rejected = {}, set()
    for f, g in logs.groupby("file"):
        head, last_entry = None, None
        for lid, line in zip(g["line_id"], g["line"]):
            if line == "":
                continue
            if re.match(r"^\s", line):
                if head is not None and head in entries:
                    entries[head][4] += "\n" + line
                else:
                    rejected.add(lid)
                continue
            parsed = read_line(line)
            head = lid
            if parsed is None:
                rejected.add(lid)
                continue
            entries[lid] = [f, *parsed]
        # repeats: equal to the previous entry of the file
        prev = None
        for lid in sorted(k for k, v in entries.items() if v[0] == f):
            cur = tuple(entries[lid][1:])
            if prev is not None and cur == prev:
                entries[lid].append("repeat")
            prev = cur
    want = {k: (v[0], v[1], v[2], v[3], v[4]) for k, v in entries.items() if len(v) == 5}
    out, rej = ingest_jobs.proxy_logs.assemble_entries(spark.read.parquet(os.path.join(small, "proxy_logs.parquet")))
    got = {r["entry_id"]: (r["file"], r["t"], r["level"], r["scope"], r["message"]) for r in
           out.select("entry_id", "file", F.unix_micros("ts").alias("t"), "level", "scope", "message").collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == want[k], k
    assert {r["line_id"] for r in rej.collect()} == rejected


def parse_value(text):
    t = text.strip()
    if t.lower() == "nan":
        return math.nan
    if t.lower() in ("+inf", "inf"):
        return math.inf
    if t.lower() == "-inf":
        return -math.inf
    if not re.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", t):
        return None
    return float(t)


def test_query_answers_against_json(spark, small):
    qr = pd.read_parquet(os.path.join(small, "query_responses.parquet"))
    want, bad = {}, set()
    for r in qr.itertuples():
        try:
            j = json.loads(r.body)
        except ValueError:
            j = None
        ok = (r.http_status == 200 and isinstance(j, dict) and j.get("status") == "success"
              and isinstance(j.get("data"), dict) and isinstance(j["data"].get("result"), list))
        if not ok:
            bad.add(r.response_id)
            continue
        for pos, s in enumerate(j["data"]["result"]):
            labels = json.dumps(dict(sorted((s.get("metric") or {}).items())), separators=(",", ":"),
                                ensure_ascii=False)
            pairs = [s["value"]] if s.get("value") is not None else (s.get("values") or [])
            for ts, v in pairs:
                ms = int(round(float(ts) * 1000))
                want[(r.response_id, pos, ms)] = (labels, parse_value(str(v)))
    samples, rejects = ingest_jobs.query_samples(spark, small)
    got = {(r["response_id"], r["position"], r["ms"]): (r["labels"], r["value"]) for r in
           samples.select("response_id", "position", F.unix_millis("ts").alias("ms"), "labels",
                          "value").collect()}
    assert got.keys() == want.keys()
    for k, (lab, v) in got.items():
        assert lab == want[k][0]
        assert (math.isnan(v) and math.isnan(want[k][1])) or v == want[k][1]
    assert {r["response_id"] for r in rejects.collect()} == bad


LINE = re.compile(r'^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{(.*)\})?[ \t]+(\S+)(?:[ \t]+(-?\d+))?[ \t]*$')
PAIR = re.compile(r'\s*([a-zA-Z_][a-zA-Z0-9_]*)\s*=\s*"((?:[^"\\]|\\.)*)"\s*(,|$)')


def read_sample(line):
    m = LINE.match(line)
    if not m:
        return None
    name, block, value, ts = m.groups()
    labels, pos, block = {}, 0, block or ""
    while pos < len(block.rstrip()):
        p = PAIR.match(block, pos)
        if not p:
            return None
        k, raw = p.group(1), p.group(2)
        if k in labels:
            return None
        labels[k] = re.sub(r'\\(.)', lambda x: {"n": "\n", "\\": "\\", '"': '"'}.get(x.group(1), x.group(0)), raw)
        pos = p.end()
    v = parse_value(value)
    if v is None:
        return None
    return name, labels, v, ts


def test_scrape_pages_against_reader(spark, small):
    pages = pd.read_parquet(os.path.join(small, "scrape_pages.parquet"))
    want = {}
    for r in pages.itertuples():
        want[(r.scrape_id, 0)] = ("up", {"instance": r.target, "job": r.job}, 1.0 if r.status_code == 200 else 0.0)
        if r.status_code != 200:
            continue
        for i, line in enumerate(r.body.split("\n"), start=1):
            line = line.rstrip("\r")
            if not line or line.startswith("#"):
                continue
            s = read_sample(line)
            if s is None:
                continue
            name, labels, v, _ = s
            labels = {k: x for k, x in labels.items() if x != "" and k not in ("job", "instance")}
            labels.update({"instance": r.target, "job": r.job})
            want[(r.scrape_id, i)] = (name, labels, v)
    samples, _ = ingest_jobs.scrape_page_samples(spark, small)
    got = {(r["scrape_id"], r["line_no"]): (r["metric"], json.loads(r["labels"]), r["value"])
           for r in samples.collect()}
    assert got.keys() == want.keys()
    for k, (name, labels, v) in got.items():
        assert (name, labels) == want[k][:2]
        assert (math.isnan(v) and math.isnan(want[k][2])) or v == want[k][2]


def test_log_patterns(spark, small):
    import re
    from collections import defaultdict
    from meshlens.plans.ingest_jobs import ingest_proxy_logs, log_patterns

    want = defaultdict(list)
    for r in ingest_proxy_logs(spark, small).collect():
        if r.level in ("warn", "error"):
            words = re.split(r"([A-Za-z0-9]+)", r.message.split("\n")[0])
            want[r.level, r.scope, "".join("#" if re.search("[0-9]", w) and i % 2 else w for i, w in enumerate(words))].append((r.file, r.ts))
    got = {(r.level, r.scope, r.pattern): tuple(r)[3:] for r in log_patterns(spark, small).collect()}
    assert want and got == {k: (len(v), len({f for f, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in want.items()}


def test_slow_trace_causes(spark, small):
    from collections import Counter, defaultdict
    from meshlens.plans.trace_jobs import critical_paths, slow_trace_causes

    length = {r.span_id: r.duration_us for r in spark.read.parquet(f"{small}/trace_spans.parquet").select("span_id", "duration_us").collect()}
    traces, entries = defaultdict(Counter), defaultdict(list)
    for r in critical_paths(spark, small).collect():
        traces[r.trace_id][r.service, r.name] += r.exclusive_us
        if r.position == 0:
            entries[r.service, r.name].append((length[r.span_id], r.trace_id))
    want = {}
    for entry, own in entries.items():
        limit = sorted(own)[int(0.95 * (len(own) - 1) + 0.5)][0]
        slow, normal = [t for d, t in own if d > limit], [t for d, t in own if d <= limit]
        for op in {op for _, t in own for op in traces[t]} if slow else ():
            a, b = (sum(traces[t][op] for t in side) / len(side) for side in (slow, normal))
            want[*entry, *op] = (len(slow), a, b, a - b)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in slow_trace_causes(spark, small).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-6) for k in want)
