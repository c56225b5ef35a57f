"""Text output: ``key TAB value`` lines, sorted by key, replacing earlier output.

Writing goes through Spark's commit protocol in ``overwrite`` mode: a run
that stops half way leaves no committed output, and a rerun replaces
whatever is there with one complete result.  Because overwriting deletes
the target first, a target that equals, contains or lies inside one of the
job's inputs is refused before anything is written.
"""

from __future__ import annotations

import getpass
import os
import posixpath
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class UnsafeOutputPath(ValueError):
    """The output path would overwrite or nest inside the job's own input."""


# A scheme, an authority if two slashes follow, and an absolute path.
_WITH_SCHEME = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*|)\Z", re.DOTALL)


def _canonical(path: str, default_fs: str) -> tuple[str, str, str]:
    """Scheme, host and normalized path of the place that Hadoop resolves ``path`` to.

    What a path leaves out comes from the default file system, where relative
    paths start in the user's home folder.  The connectors for one object
    store count as one scheme, and ports are left out: a file system may be
    named with or without its usual one.
    """
    default = _WITH_SCHEME.match(default_fs)
    default_scheme, default_host = (default[1].lower(), default[2] or "") if default else ("file", "")
    found = _WITH_SCHEME.match(path)
    scheme, host, name = (found[1].lower(), found[2] or "", unquote(found[3]) or "/") if found else (default_scheme, "", path)
    if scheme == "file":
        return ("file", "", os.path.realpath(os.path.abspath(name)))
    if not host and scheme == default_scheme:
        host = default_host
    name = os.path.normpath(posixpath.join("/user", getpass.getuser(), name))
    return ("s3" if scheme in ("s3a", "s3n") else scheme, re.sub(r":[0-9]*\Z", "", host).lower(), "/" + name.lstrip("/"))


def _default_fs() -> str:
    spark = SparkSession.getActiveSession()
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///") if spark else "file:///"


def _within(inner: tuple[str, str, str], outer: tuple[str, str, str]) -> bool:
    return inner[:2] == outer[:2] and (inner[2] == outer[2] or inner[2].startswith(outer[2].rstrip("/") + "/"))


def check_output_path(output: str, inputs: Iterable[str], default_fs: str | None = None) -> None:
    """Refuse an output path that equals, contains or lies inside any input path.

    ``default_fs`` is where paths without a scheme lie; the session's own
    default unless given.
    """
    default_fs = default_fs or _default_fs()
    out = _canonical(output, default_fs)
    for item in inputs:
        inp = _canonical(item, default_fs)
        if _within(out, inp) or _within(inp, out):
            raise UnsafeOutputPath(f"output {output!r} overlaps input {item!r}")


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows by their keys; strings order by their UTF-8 bytes, so ``10`` precedes ``9``."""
    return df.orderBy(*keys)


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One ``value`` column per row: key and value columns joined by tabs (NULL as empty text), sorted by key."""
    return _joined(sort_by_key(df, keys), keys, values)


def _joined(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return df.select(F.concat_ws("\t", *[_text(c) for c in [*keys, *values]]).alias("value"))


def write_key_value_text(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str],
                         extra_inputs: Iterable[str] = (), single_file: bool = False) -> None:
    """Write ``key TAB value`` lines sorted by key, replacing earlier output at ``path``.

    The files ``df`` reads, plus ``extra_inputs`` (pass the paths the inputs
    were read from, so that a target inside an input folder is caught too),
    are checked first (see :func:`check_output_path`).  Part files follow key order; ``single_file``
    funnels the sorted rows into one file, which suits small reports only.
    """
    check_output_path(path, [*df.inputFiles(), *extra_inputs])
    if single_file:  # sorted after the rows have met: merging partitions promises no order
        lines = _joined(df.repartition(1).sortWithinPartitions(*keys), keys, values)
    else:
        lines = key_value_lines(df, keys, values)
    lines.write.mode("overwrite").text(path)
