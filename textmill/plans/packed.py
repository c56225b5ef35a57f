"""Packed transition records: ``;``-separated records of ``machine,from,symbol,to``.

Each line packs many records.  Empty pieces (``;;``, a trailing ``;``, an
empty line) are skipped and the rest are numbered from 1 within their line;
a record is split on ``,`` with trailing empty fields dropped and nothing is
trimmed.  Records with fewer than three fields are quarantined.

Lines are deduplicated before they are exploded: a packed line is far
narrower than its exploded records, each of which would carry the file path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.text import split_fields
from textmill.operators.aggregates import count_by_key
from textmill.operators.filters import filter_full_match
from textmill.sources.lines import one_row_per_line, read_named_lines

TABLE = "packed_lines"
RECORD_SEP = ";"
FIELD_SEP = ","
MIN_FIELDS = 3
TRANSITION_FIELDS = 4
SYMBOLS = r"a|b"


def explode_packed_records(lines: DataFrame, record_sep: str = RECORD_SEP, field_sep: str = FIELD_SEP) -> DataFrame:
    """One row per non-empty record: ``file, line_no, record_no, record, fields``."""
    distinct = one_row_per_line(lines.select("file", "line_no", "line"))
    pieces = F.filter(F.split(F.col("line"), record_sep), lambda r: r != "")
    exploded = distinct.select("file", "line_no", F.posexplode(pieces).alias("_pos", "record"))
    return exploded.select(
        "file", "line_no",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        "record",
        split_fields(F.col("record"), field_sep).alias("fields"),
    )


def packed_records(lines: DataFrame) -> DataFrame:
    """Every packed record, whatever its field count or symbol."""
    return explode_packed_records(lines)


def packed_record_rejects(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Records with fewer than ``min_fields`` fields, with reason ``too_few_fields``."""
    recs = explode_packed_records(lines)
    return recs.filter(F.size("fields") < min_fields).select(
        "file", "line_no", "record_no", "record", F.lit("too_few_fields").alias("reason")
    )


def _valid_records(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    return explode_packed_records(lines).filter(F.size("fields") >= min_fields)


def symbol_counts(lines: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """Records per symbol (field 2) that wholly matches ``symbols``, case-sensitive and untrimmed."""
    recs = _valid_records(lines).select(F.get("fields", 2).alias("symbol"))
    return count_by_key(filter_full_match(recs, "symbol", symbols), "symbol", "n_records")


def machine_symbol_counts(lines: DataFrame) -> DataFrame:
    """Records per machine (field 0) and symbol (field 2), over all symbols."""
    recs = _valid_records(lines).select(F.get("fields", 0).alias("machine"), F.get("fields", 2).alias("symbol"))
    return count_by_key(recs, ["machine", "symbol"], "n_records")


def transition_counts(lines: DataFrame) -> DataFrame:
    """Records per full transition ``machine, from_state, symbol, to_state`` (records of at least four fields)."""
    recs = _valid_records(lines, TRANSITION_FIELDS).select(
        *[F.get("fields", i).alias(name) for i, name in enumerate(["machine", "from_state", "symbol", "to_state"])]
    )
    return count_by_key(recs, ["machine", "from_state", "symbol", "to_state"], "n_records")


def machine_validation(lines: DataFrame) -> DataFrame:
    """Is each machine's transition table deterministic and complete? ``machine, n_states, n_symbols, n_ambiguous, n_missing``.

    ``n_ambiguous`` counts pairs of state and symbol that lead to several
    states, ``n_missing`` those of the machine's states and symbols without a
    transition.  Missing pairs follow from the counts, so no pair that is not
    there is ever built, and a machine of any size combines on the map side.
    """
    recs = _valid_records(lines, TRANSITION_FIELDS).select(
        *[F.get("fields", i).alias(name) for i, name in enumerate(["machine", "from_state", "symbol", "to_state"])])
    none = F.lit(None).cast("string")
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b")) for kind, a, b in [
        ("state", F.col("from_state"), none), ("state", F.col("to_state"), none),
        ("symbol", F.col("symbol"), none), ("pair", F.col("from_state"), F.col("symbol"))]])
    # Transitions are distinct, so a pair is counted once per state it leads to.
    counted = count_by_key(recs.distinct().select("machine", F.inline(parts)), ["machine", "kind", "a", "b"], "n")

    def how_many(condition: Column) -> Column:
        return F.count(F.when(condition, F.lit(1)))

    kind = F.col("kind")
    found = counted.groupBy("machine").agg(
        how_many(kind == "state").alias("n_states"), how_many(kind == "symbol").alias("n_symbols"),
        how_many((kind == "pair") & (F.col("n") > 1)).alias("n_ambiguous"), how_many(kind == "pair").alias("_pairs"))
    missing = F.col("n_states") * F.col("n_symbols") - F.col("_pairs")
    return found.select("machine", "n_states", "n_symbols", "n_ambiguous", missing.alias("n_missing"))


def machine_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`machine_validation` over the packed line table in ``tables_dir``."""
    return machine_validation(read_named_lines(spark, tables_dir, TABLE))


def symbol_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`symbol_counts` over the packed line table in ``tables_dir``."""
    return symbol_counts(read_named_lines(spark, tables_dir, TABLE))


def packed_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`packed_records` over the packed line table in ``tables_dir``."""
    return packed_records(read_named_lines(spark, tables_dir, TABLE))


def packed_record_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`packed_record_rejects` over the packed line table in ``tables_dir``."""
    return packed_record_rejects(read_named_lines(spark, tables_dir, TABLE))


def machine_symbol_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`machine_symbol_counts` over the packed line table in ``tables_dir``."""
    return machine_symbol_counts(read_named_lines(spark, tables_dir, TABLE))


def transition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`transition_counts` over the packed line table in ``tables_dir``."""
    return transition_counts(read_named_lines(spark, tables_dir, TABLE))
