"""Plain-Python versions of the jobs, for checking the Spark plans on small tables.

Everything here runs line by line in one process, straight from the rules
each job documents; it shares no code with the library.
"""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import json
import math
import re
import struct
import unicodedata
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

JAVA_WS = "[ \t\n\x0b\f\r]"
NON_WS = "[^ \t\n\x0b\f\r]"
DOT = "[^\n\r\x85\u2028\u2029]"
TRIM = "".join(chr(i) for i in range(0x21))


def lines(tables_dir, name):
    """Distinct lines of a table as {(file, line_no): line}."""
    t = pq.read_table(f"{tables_dir}/{name}.parquet", columns=["file", "line_no", "line"]).to_pydict()
    return {(f, n): s for f, n, s in zip(t["file"], t["line_no"], t["line"])}


def jtrim(s):
    return s.strip(TRIM)


def jsplit(s, regex):
    if s == "":
        return [""]
    parts = re.split(regex, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def int32(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


DEC = r"[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*"


def decimal_text(t):
    if t is None or not re.fullmatch(DEC, t):
        return None
    d = Decimal(t.strip(TRIM))
    return d if math.isfinite(float(d)) else None


def f32(d):
    return struct.unpack("f", struct.pack("f", float(d)))[0]


def money(d):
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    s = f"{abs(q):.2f}"
    if s.startswith("0."):
        s = s[1:]
    return ("-" if d < 0 else "") + s


def lenient(key):
    m = re.match(r"([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})", jtrim(key))
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    months = y * 12 + (mo - 1)
    base = dt.date(months // 12, months % 12 + 1, 1)
    return base + dt.timedelta(days=d - 1)


# ---- customers -------------------------------------------------------------

def customers_parsed(tables_dir):
    out = {}
    for k, line in lines(tables_dir, "customer_lines").items():
        f = jsplit(jtrim(line), r"\|")
        if len(f) < 7:
            out[k] = ("too_few_fields", line, f)
        elif int32(f[3]) is None:
            out[k] = ("bad_nation", line, f)
        elif decimal_text(f[5]) is None:
            out[k] = ("bad_balance", line, f)
        else:
            out[k] = (None, line, f)
    return out


def segment_balance(tables_dir):
    groups = collections.defaultdict(list)
    for reason, _, f in customers_parsed(tables_dir).values():
        if reason is None:
            b, n = decimal_text(f[5]), int32(f[3])
            if float(b) > 8000 and 1 < n < 15:
                groups[f[6]].append(b)
    return [(s, len(v), float(sum(v)) / len(v)) for s, v in groups.items()]


def customer_rejects(tables_dir):
    return [(k[0], k[1], line, r) for k, (r, line, _) in customers_parsed(tables_dir).items() if r]


def customer_records(tables_dir):
    out = []
    for k, (r, _, f) in customers_parsed(tables_dir).items():
        if r is None:
            out.append((k[0], k[1], f[0], f[1], f[2], int32(f[3]), f[4], float(decimal_text(f[5])), f[6],
                        f[7] if len(f) > 7 else None))
    return out


def nation_balance_stats(tables_dir):
    groups = collections.defaultdict(list)
    for r, _, f in customers_parsed(tables_dir).values():
        if r is None:
            groups[int32(f[3])].append(decimal_text(f[5]))
    return [(n, len(v), float(sum(v)) / len(v), float(min(v)), float(max(v))) for n, v in groups.items()]


def segment_balance_totals(tables_dir):
    groups = collections.defaultdict(Decimal)
    for r, _, f in customers_parsed(tables_dir).values():
        if r is None:
            groups[f[6]] += decimal_text(f[5])
    return [(s, float(t), money(t)) for s, t in groups.items()]


# ---- sales -----------------------------------------------------------------

def sales_parsed(tables_dir):
    out = {}
    for k, line in lines(tables_dir, "store_sale_lines").items():
        f = jsplit(jtrim(line), JAVA_WS + JAVA_WS + "+")
        if len(f) < 6:
            out[k] = ("too_few_fields", line, f)
        elif decimal_text(f[4]) is None:
            out[k] = ("bad_amount", line, f)
        else:
            out[k] = (None, line, f)
    return out


def _sales_totals(tables_dir, key):
    groups = collections.defaultdict(Decimal)
    for r, _, f in sales_parsed(tables_dir).values():
        if r is None:
            kk = key(f)
            if kk is not None:
                groups[kk] += decimal_text(f[4])
    return groups


def category_sales(tables_dir):
    return [(c, float(t), money(t)) for c, t in _sales_totals(tables_dir, lambda f: f[3]).items()]


def store_sales_totals(tables_dir):
    return [(c, float(t), money(t)) for c, t in _sales_totals(tables_dir, lambda f: f[2]).items()]


def category_payment_totals(tables_dir):
    counts = collections.Counter()
    for r, _, f in sales_parsed(tables_dir).values():
        if r is None:
            counts[(f[3], f[5])] += 1
    totals = _sales_totals(tables_dir, lambda f: (f[3], f[5]))
    return [(c, p, counts[(c, p)], float(t), money(t)) for (c, p), t in totals.items()]


def monthly_category_sales(tables_dir):
    def key(f):
        d = lenient(f[0])
        return None if d is None else (f"{d.year:04d}-{d.month:02d}", f[3])
    return [(m, c, float(t), money(t)) for (m, c), t in _sales_totals(tables_dir, key).items()]


def store_sale_records(tables_dir):
    return [(k[0], k[1], f[0], f[1], f[2], f[3], float(decimal_text(f[4])), f[5])
            for k, (r, _, f) in sales_parsed(tables_dir).items() if r is None]


def store_sale_rejects(tables_dir):
    return [(k[0], k[1], line, r) for k, (r, line, _) in sales_parsed(tables_dir).items() if r]


# ---- temperatures ----------------------------------------------------------

def temps_parsed(tables_dir):
    out = {}
    for k, line in lines(tables_dir, "temperature_lines").items():
        f = jsplit(jtrim(line), JAVA_WS + "*," + JAVA_WS + "*")
        if len(f) < 2:
            out[k] = ("too_few_fields", line, f)
        elif int32(f[1]) is None:
            out[k] = ("bad_temperature", line, f)
        else:
            out[k] = (None, line, f)
    return out


def yearly_temperature_stats(tables_dir):
    groups = collections.defaultdict(list)
    for r, _, f in temps_parsed(tables_dir).values():
        if r is None:
            groups[f[0]].append(int32(f[1]))
    out = []
    for y, v in groups.items():
        out.append((y, min(v), max(v), sum(v) / len(v), money(Decimal(sum(v)) / Decimal(len(v)))))
    return out


def yearly_temperature_report(tables_dir):
    return [(y, f"MinMaxAvgWritable{{min={lo}, max={hi}, avg={t}}}")
            for y, lo, hi, _, t in yearly_temperature_stats(tables_dir)]


def temperature_rejects(tables_dir):
    return [(k[0], k[1], line, r) for k, (r, line, _) in temps_parsed(tables_dir).items() if r]


def temperature_readings(tables_dir):
    groups = collections.defaultdict(list)
    for r, _, f in temps_parsed(tables_dir).values():
        if r is None:
            groups[f[0]].append(int32(f[1]))
    return groups


# ---- weather ---------------------------------------------------------------

def weather_parsed(tables_dir, measures=("max", "min")):
    readings, rejects = [], []
    pos = {"max": 5, "min": 6}
    for k, line in lines(tables_dir, "weather_lines").items():
        f = jsplit(jtrim(line), JAVA_WS + "+")
        if len(f) < 7:
            rejects.append((k[0], k[1], None, line, "too_few_fields"))
            continue
        for m in measures:
            t = f[pos[m]]
            if t == "-9999.0":
                continue
            d = decimal_text(t)
            if d is None or not math.isfinite(f32(d)):
                rejects.append((k[0], k[1], m, line, "bad_number"))
            else:
                readings.append((k[0], k[1], m, f[0], f[1], f32(d)))
    return readings, rejects


def _label(v):
    return "Hot Day" if v > 40 else "Cold Day" if v < 10 else None


def hot_cold_days(tables_dir, measures=("max", "min")):
    readings, _ = weather_parsed(tables_dir, measures)
    return [(r[4], _label(r[5])) for r in readings if _label(r[5])]


def hot_cold_days_max_only(tables_dir):
    return hot_cold_days(tables_dir, ("max",))


def hot_cold_day_counts(tables_dir):
    return [(d, lab, n) for (d, lab), n in collections.Counter(hot_cold_days(tables_dir)).items()]


def monthly_hot_cold_counts(tables_dir):
    c = collections.Counter((d[:4] + "-" + d[4:6], lab) for d, lab in hot_cold_days(tables_dir)
                            if re.fullmatch("[0-9]{8}", d))
    return [(m, lab, n) for (m, lab), n in c.items()]


def station_temperature_stats(tables_dir):
    readings, _ = weather_parsed(tables_dir, ("max",))
    g = collections.defaultdict(list)
    for r in readings:
        g[r[3]].append(r[5])
    return [(s, len(v), min(v), max(v), sum(v) / len(v)) for s, v in g.items()]


def weather_readings(tables_dir):
    return weather_parsed(tables_dir)[0]


def weather_rejects(tables_dir):
    return weather_parsed(tables_dir)[1]


# ---- dated tokens ----------------------------------------------------------

def tokens_parsed(tables_dir):
    acc, rej = [], []
    for k, line in lines(tables_dir, "dated_token_lines").items():
        if "," not in line:
            rej.append((k[0], k[1], line, "no_separator"))
            continue
        key, payload = line.split(",", 1)
        d = lenient(key)
        if d is None:
            rej.append((k[0], k[1], line, "bad_date"))
            continue
        acc.append((d, jsplit(re.sub(JAVA_WS, "", payload), ",")))
    return acc, rej


def _histograms(tables_dir, fmt):
    g = collections.defaultdict(collections.Counter)
    for d, toks in tokens_parsed(tables_dir)[0]:
        c = g[fmt(d)]
        for t in toks:
            c[t] += 1
    return g


def _month(d):
    return f"{d.year:04d}-{d.month:02d}"


def _day(d):
    return f"{d.year:04d}-{d.month:02d}-{d.day:02d}"


def _json(c):
    return json.dumps(dict(sorted(c.items())), ensure_ascii=False, separators=(",", ":"))


def monthly_token_counts(tables_dir):
    return [(m, _json(c)) for m, c in _histograms(tables_dir, _month).items()]


def daily_token_counts(tables_dir):
    return [(m, _json(c)) for m, c in _histograms(tables_dir, _day).items()]


def monthly_token_rows(tables_dir):
    return [(m, t, n) for m, c in _histograms(tables_dir, _month).items() for t, n in c.items()]


def token_totals(tables_dir):
    n, months = collections.Counter(), collections.Counter()
    for _, t, c in monthly_token_rows(tables_dir):
        n[t] += c
        months[t] += 1
    return [(t, n[t], months[t]) for t in n]


def dated_token_rejects(tables_dir):
    return tokens_parsed(tables_dir)[1]


# ---- access logs -----------------------------------------------------------

LOG = re.compile(f'({NON_WS}+) - - \\[({DOT}+)] "({NON_WS}+) (/{NON_WS}*) HTTP/{NON_WS}+" {NON_WS}+ ([0-9]+)')


def log_parsed(tables_dir):
    out = {}
    for k, line in lines(tables_dir, "access_log_lines").items():
        m = LOG.fullmatch(line)
        out[k] = (line, m.groups() if m else None)
    return out


def _requests(tables_dir, int64_bytes=True):
    for k, (_, g) in log_parsed(tables_dir).items():
        if g and (not int64_bytes or int(g[4]) < 2**63):
            yield k, g


def host_request_counts(tables_dir):
    return list(collections.Counter(g[0] for _, g in _requests(tables_dir, False)).items())


def path_request_counts(tables_dir):
    return list(collections.Counter(g[3] for _, g in _requests(tables_dir)).items())


def method_request_counts(tables_dir):
    return list(collections.Counter(g[2] for _, g in _requests(tables_dir)).items())


def status_request_counts(tables_dir):
    return list(collections.Counter(
        re.fullmatch(f'{NON_WS}+ - - \\[{DOT}+] "{NON_WS}+ /{NON_WS}* HTTP/{NON_WS}+" ({NON_WS}+) [0-9]+', line).group(1)
        for (_, (line, g)) in log_parsed(tables_dir).items() if g and int(g[4]) < 2**63).items())


def host_bytes_stats(tables_dir):
    n, b = collections.Counter(), collections.Counter()
    for _, g in _requests(tables_dir):
        n[g[0]] += 1
        b[g[0]] += int(g[4])
    return [(h, n[h], Decimal(b[h]), b[h] / n[h]) for h in n]


def access_log_records(tables_dir):
    return [(k[0], k[1], g[0], g[1], g[2], g[3], int(g[4])) for k, g in _requests(tables_dir)]


def access_log_rejects(tables_dir):
    out = []
    for k, (line, g) in log_parsed(tables_dir).items():
        if g is None or int(g[4]) >= 2**63:
            out.append((k[0], k[1], line, "empty" if line == "" else "no_match"))
    return out


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def hourly_request_counts(tables_dir):
    c = collections.Counter()
    for _, g in _requests(tables_dir):
        m = re.fullmatch(r"([0-9]{2})/([A-Z][a-z]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})", g[1])
        if not m or m.group(2) not in MONTHS:
            continue
        d, mon, y, hh, mm, ss, sign, oh, om = m.groups()
        try:
            local = dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mm), int(ss))
        except ValueError:
            continue
        off = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
        utc = local - off
        c[utc.replace(minute=0, second=0)] += 1
    return list(c.items())


def top_hosts(tables_dir):
    ranked = sorted(host_request_counts(tables_dir), key=lambda x: (-x[1], x[0].encode()))
    return [(i + 1, h, n) for i, (h, n) in enumerate(ranked[:10])]


# ---- packed records --------------------------------------------------------

def packed(tables_dir):
    out = []
    for k, line in lines(tables_dir, "packed_lines").items():
        pieces = [p for p in line.split(";") if p != ""]
        for i, p in enumerate(pieces):
            out.append((k[0], k[1], i + 1, p, jsplit(p, ",")))
    return out


def packed_records(tables_dir):
    return [(f, n, i, r, tuple(fl)) for f, n, i, r, fl in packed(tables_dir)]


def packed_record_rejects(tables_dir):
    return [(f, n, i, r, "too_few_fields") for f, n, i, r, fl in packed(tables_dir) if len(fl) < 3]


def symbol_counts(tables_dir):
    return list(collections.Counter(fl[2] for *_, fl in packed(tables_dir) if len(fl) >= 3 and fl[2] in ("a", "b")).items())


def machine_symbol_counts(tables_dir):
    c = collections.Counter((fl[0], fl[2]) for *_, fl in packed(tables_dir) if len(fl) >= 3)
    return [(m, s, n) for (m, s), n in c.items()]


def transition_counts(tables_dir):
    c = collections.Counter(tuple(fl[:4]) for *_, fl in packed(tables_dir) if len(fl) >= 4)
    return [(*k, n) for k, n in c.items()]


# ---- console records -------------------------------------------------------

DELIM = re.compile(r"[A-Za-z]{3}," + JAVA_WS + "[0-9]{2}" + JAVA_WS + "[A-Za-z]{3}" + JAVA_WS + "[0-9]{4,}"
                   + JAVA_WS + "[0-9]{2}:[0-9]{2}:[0-9]{2}")


def console_records(tables_dir):
    """[(file, record_no, header, [body lines])] for every record, bodies possibly empty; and delimiter counts."""
    by_file = collections.defaultdict(dict)
    for (f, n), line in lines(tables_dir, "record_log_lines").items():
        by_file[f][n] = line
    records, delims = [], {}
    for f, ls in by_file.items():
        cur = [f, 0, None, []]
        records.append(cur)
        delims[f] = 0
        for n in sorted(ls):
            line = ls[n]
            if DELIM.fullmatch(line):
                delims[f] += 1
                cur = [f, delims[f], line, []]
                records.append(cur)
            else:
                cur[3].append(line)
    return records, delims


def _size(body):
    return sum(len(b.encode()) + 1 for b in body)


def pattern_records(tables_dir):
    return [(f, k, h, "\n".join(b)) for f, k, h, b in console_records(tables_dir)[0] if b]


def pattern_records_keep_header(tables_dir):
    return [(f, k, "\n".join(([h] if h is not None else []) + b)) for f, k, h, b in console_records(tables_dir)[0] if b]


def pattern_records_max_bytes(tables_dir, max_bytes=4096):
    return [(f, k, h, "\n".join(b)) for f, k, h, b in console_records(tables_dir)[0] if b and _size(b) < max_bytes]


def records_per_file(tables_dir):
    recs, delims = console_records(tables_dir)
    n, lines_ = collections.Counter(), collections.Counter()
    for f, _, _, b in recs:
        if b:
            n[f] += 1
            lines_[f] += len(b)
    return [(f, n[f], lines_[f], d) for f, d in delims.items()]


def record_size_stats(tables_dir):
    g = collections.defaultdict(list)
    for f, _, _, b in console_records(tables_dir)[0]:
        if b:
            g[f].append(_size(b))
    return [(f, min(v), max(v), sum(v) / len(v)) for f, v in g.items()]


# ---- sessions, histories, runs ----------------------------------------------

def loads(tables_dir, name):
    """Load time of every distinct line of a table."""
    t = pq.read_table(f"{tables_dir}/{name}.parquet", columns=["file", "line_no", "loaded_at"])
    micros = t["loaded_at"].cast("timestamp[us]", safe=False).to_pylist()
    return {(f, n): at for f, n, at in zip(t["file"].to_pylist(), t["line_no"].to_pylist(), micros)}


def utf8(text):
    return text.encode()


def instant(text):
    """A valid request time text in UTC."""
    m = re.fullmatch(r"([0-9]{2})/([A-Z][a-z]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})", text)
    if not m or m[2] not in MONTHS:
        return None
    try:
        at = dt.datetime(int(m[3]), MONTHS.index(m[2]) + 1, int(m[1]), int(m[4]), int(m[5]), int(m[6]))
    except ValueError:
        return None
    offset = dt.timedelta(hours=int(m[8]), minutes=int(m[9]))
    return at - offset if m[7] == "+" else at + offset


def host_sessions(tables_dir):
    by_host = collections.defaultdict(list)
    for k, g in _requests(tables_dir):
        at = instant(g[1])
        if at is not None:
            by_host[g[0]].append((at, utf8(k[0]), k[1], g[3], int(g[4])))
    out = []
    for host, visits in by_host.items():
        visits.sort()
        session = []
        for visit in visits:
            if session and visit[0] - session[-1][0] > dt.timedelta(minutes=30):
                out.append((host, session))
                session = []
            session.append(visit)
        out.append((host, session))
    return [(h, s[0][0], s[-1][0], len(s), Decimal(sum(v[4] for v in s)), s[0][3], s[-1][3]) for h, s in out]


def customer_history(tables_dir):
    loaded = loads(tables_dir, "customer_lines")
    versions = collections.defaultdict(dict)
    for f, n, key, *details in sorted(customer_records(tables_dir), key=lambda r: (utf8(r[0]), r[1])):
        versions[key][loaded[(f, n)]] = tuple(details)
    out = []
    for key, by_load in versions.items():
        kept = []
        for at in sorted(by_load):
            if not kept or kept[-1][0] != by_load[at]:
                kept.append((by_load[at], at))
        ends = [at for _, at in kept[1:]] + [None]
        out += [(key, *details, at, end) for (details, at), end in zip(kept, ends)]
    return out


def token_associations(tables_dir):
    held = [sorted(set(toks), key=utf8) for *_, toks in tokens_parsed(tables_dir)[0]]
    single = collections.Counter(t for toks in held for t in toks)
    both = collections.Counter((a, b) for toks in held for i, a in enumerate(toks) for b in toks[i + 1:])
    return [(a, b, n, single[a], single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in both.items()]


def console_message_patterns(tables_dir):
    found = collections.defaultdict(lambda: [0, set(), []])
    file, at = None, None
    for (f, _), line in sorted(lines(tables_dir, "record_log_lines").items()):
        if f != file:
            file, at = f, None
        if DELIM.fullmatch(line):
            at = None
            parts = re.split(JAVA_WS, line)
            if parts[2] in MONTHS and len(parts[3]) == 4:
                h, m, s = parts[4].split(":")
                try:
                    at = dt.datetime(int(parts[3]), MONTHS.index(parts[2]) + 1, int(parts[1]), int(h), int(m), int(s))
                except ValueError:
                    at = None
        elif re.search(NON_WS, line):
            words = re.split(f"({JAVA_WS}+)", line)
            entry = found["".join("#" if re.search("[0-9]", w) else w for w in words)]
            entry[0] += 1
            entry[1].add(f)
            entry[2] += [at] if at else []
    return [(p, n, len(files), min(times, default=None), max(times, default=None)) for p, (n, files, times) in found.items()]


def _runs(days):
    """Runs of consecutive days among a set of dates."""
    out = []
    for day in sorted(days):
        if out and day - out[-1][-1] == dt.timedelta(days=1):
            out[-1].append(day)
        else:
            out.append([day])
    return out


def hot_cold_spells(tables_dir):
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for _, _, _, station, date, value in weather_parsed(tables_dir)[0]:
        if _label(value) and re.fullmatch("[0-9]{8}", date):
            try:
                day = dt.date(int(date[:4]), int(date[4:6]), int(date[6:]))
            except ValueError:
                continue
            days[(station, _label(value))][day].append(value)
    out = []
    for (station, label), by_day in days.items():
        for run in _runs(by_day):
            values = [v for day in run for v in by_day[day]]
            out.append((station, label, run[0], run[-1], len(run), max(values) if label == "Hot Day" else min(values)))
    return out


def missing_sales_days(tables_dir):
    days = collections.defaultdict(set)
    for reason, _, f in sales_parsed(tables_dir).values():
        if reason is None and lenient(f[0]):
            days[f[2]].add(lenient(f[0]))
    one = dt.timedelta(days=1)
    return [(store, a[-1] + one, b[0] - one, (b[0] - a[-1]).days - 1)
            for store, present in days.items() for a, b in zip(_runs(present), _runs(present)[1:])]


def machine_validation(tables_dir):
    table = collections.defaultdict(lambda: collections.defaultdict(set))
    for *_, fields in packed(tables_dir):
        if len(fields) >= 4:
            table[fields[0]][(fields[1], fields[2])].add(fields[3])
    out = []
    for machine, moves in table.items():
        states = {s for s, _ in moves} | {s for to in moves.values() for s in to}
        symbols = {y for _, y in moves}
        out.append((machine, len(states), len(symbols), sum(len(to) > 1 for to in moves.values()),
                    sum((s, y) not in moves for s in states for y in symbols)))
    return out


def host_peak_minutes(tables_dir):
    by_host = collections.defaultdict(list)
    for _, g in _requests(tables_dir):
        if instant(g[1]):
            by_host[g[0]].append(instant(g[1]))
    minute = dt.timedelta(seconds=60)
    out = []
    for host, times in by_host.items():
        times.sort()
        n, at = max((bisect.bisect_left(times, at + minute) - bisect.bisect_left(times, at), -i) for i, at in enumerate(times))
        out.append((host, n, times[-at]))
    return out


def sales_total_revisions(tables_dir):
    loaded = loads(tables_dir, "store_sale_lines")
    brought = collections.defaultdict(list)
    for k, (reason, _, f) in sales_parsed(tables_dir).items():
        if reason is None and lenient(f[0]):
            brought[(_month(lenient(f[0])), f[3], _month(loaded[k]))].append(decimal_text(f[4]))
    out = []
    for (month, category, load_month), amounts in brought.items():
        total = sum((sum(v) for k, v in brought.items() if k[:2] == (month, category) and k[2] <= load_month), Decimal(0))
        out.append((month, category, load_month, len(amounts), float(sum(amounts)), float(total), money(total)))
    return out


def completed_weather_readings(tables_dir):
    loaded = loads(tables_dir, "weather_lines")
    days = collections.defaultdict(dict)
    for k, line in lines(tables_dir, "weather_lines").items():
        f = jsplit(jtrim(line), JAVA_WS + "+")
        if len(f) < 7 or not re.fullmatch("[0-9]{8}", f[1]):
            continue
        try:
            day = dt.date(int(f[1][:4]), int(f[1][4:6]), int(f[1][6:]))
        except ValueError:
            continue
        for measure, text in (("max", f[5]), ("min", f[6])):
            order, value = (loaded[k], utf8(k[0]), k[1]), None
            if text != "-9999.0":
                if decimal_text(text) is None or abs(float(decimal_text(text))) > 3.4e38:
                    continue
                value = f32(decimal_text(text))
            held = days[(f[0], measure)].setdefault(day, (None, None))
            if value is not None and (held[1] is None or order > held[0]):
                days[(f[0], measure)][day] = (order, value)
    out = []
    for (station, measure), found in days.items():
        known = {d: v for d, (_, v) in found.items() if v is not None}
        for day, (_, value) in found.items():
            gap = None
            if value is None:
                a, b = max((d for d in known if d < day), default=None), min((d for d in known if d > day), default=None)
                if a and b:
                    gap = (b - a).days
                    value = known[a] + (known[b] - known[a]) * (day - a).days / gap
            out.append((station, day, measure, value, gap))
    return out


def customer_identities(tables_dir):
    loaded = loads(tables_dir, "customer_lines")
    latest = {}
    for r in sorted(customer_records(tables_dir), key=lambda r: (loaded[r[:2]], utf8(r[0]), r[1])):
        latest[r[2]] = r
    groups = {key: {key} for key in latest}
    by_value = collections.defaultdict(list)
    for key, r in latest.items():
        name, address = ("".join(t.lower().split()) for t in (r[3], r[4]))
        by_value[re.sub("[^0-9]", "", r[6])].append(key)
        by_value[(name, address) if name and address else ""].append(key)
    by_value.pop("", None)
    for keys in by_value.values():
        merged = set().union(*(groups[k] for k in keys))
        for k in merged:
            groups[k] = merged
    return [(key, min(group, key=utf8), len(group)) for key, group in groups.items()]


def console_search_index(tables_dir):
    hits, records = collections.Counter(), set()
    file, record = None, 0
    for (f, _), line in sorted(lines(tables_dir, "record_log_lines").items()):
        if f != file:
            file, record = f, 0
        if DELIM.fullmatch(line):
            record += 1
            continue
        records.add((f, record))
        kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in line)
        hits.update((word.lower(), f, record) for word in kept.split(" ") if word)
    held = collections.Counter(word for word, _, _ in hits)
    return [(w, f, r, n, held[w], n * math.log(len(records) / held[w])) for (w, f, r), n in hits.items()]
