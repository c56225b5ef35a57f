"""Line patterns shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill.functions.text import anchored

# Common log format request line: host, "- -", [time], "METHOD /path HTTP/x", status, bytes.
ACCESS_LOG = r'(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" (\S+) (\d+)'
ACCESS_LOG_GROUPS = ("host", "time_text", "method", "path", "status", "bytes_text")

# A console timestamp line such as "Tue, 05 Mar 2024 10:22:33".
TIMESTAMP_LINE = r"[A-Za-z]{3},\s\d{2}\s[A-Za-z]{3}\s\d{4,}\s\d{2}:\d{2}:\d{2}"

# English month abbreviations in title case.
MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# What follows the weekday in a timestamp line, with a time zone added.
HEADER_TIME = rf"[0-9]{{2}} {MONTH} [0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \+0000"
HEADER_TIME_FORMAT = "dd MMM yyyy HH:mm:ss Z"

# Request time text: dd/Mon/yyyy:HH:mm:ss +hhmm.
REQUEST_TIME = rf"[0-9]{{2}}/{MONTH}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}"
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def regex_groups(line: Column, regex: str, n_groups: int) -> Column:
    """The capture groups of a whole-line match as an array, in one regex pass.

    A matching line is rewritten to its groups joined by a newline and then
    split; a line that does not match comes back unsplit.  Test the result
    with :func:`groups_matched`.  The pattern must not let a group span a
    newline (``.`` and ``\\S`` never do).
    """
    joined = F.regexp_replace(line, anchored(regex), "\n".join(f"${i}" for i in range(1, n_groups + 1)))
    return F.split(joined, "\n")


def groups_matched(groups: Column, line: Column, n_groups: int) -> Column:
    """True when :func:`regex_groups` found a whole-line match (a line holding a newline never matches)."""
    return ~line.contains("\n") & (F.size(groups) == n_groups)


def request_instant(time_text: Column) -> Column:
    """The UTC instant of a request time text, or NULL when it is not exactly in the log format."""
    parsed = F.try_to_timestamp(time_text, F.lit(REQUEST_TIME_FORMAT))
    return F.when(time_text.rlike(anchored(REQUEST_TIME)), parsed)


def header_instant(line: Column) -> Column:
    """The time of a console timestamp line, read as UTC; NULL when it is no valid time.

    Years have four digits and months are English abbreviations in title case; the weekday is not checked.
    """
    text = F.concat(F.regexp_replace(F.substring(line, 6, 1000), r"\s", " "), F.lit(" +0000"))
    return F.when(text.rlike(anchored(HEADER_TIME)), F.try_to_timestamp(text, F.lit(HEADER_TIME_FORMAT)))


def utc_hour(ts: Column) -> Column:
    """Truncate an instant to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
