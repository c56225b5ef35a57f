"""Path-to-path runs of the text jobs.

Each report reads lines (a Parquet line table, or raw text files that are
numbered on read), runs one job and writes its result as sorted
``key TAB value`` text, the way the classic jobs wrote their output.

Run from the command line::

    python -m textmill.reports segment_balance customer_lines.parquet out/ --input-format lines
    python -m textmill.reports host_request_counts logs/ out/ --input-format text
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from textmill.plans import customers, packed, sales, temperatures, tokens, weather, weblogs
from textmill.sinks import check_output_path, write_key_value_text
from textmill.sources.lines import read_line_table, scan_text_lines


@dataclass(frozen=True)
class Report:
    """A job, the columns of its text output, and the job that lists the lines it rejects."""

    job: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    values: tuple[str, ...]


REPORTS: dict[str, Report] = {
    "segment_balance": Report(customers.segment_balance, customers.customer_rejects, ("segment",), ("n_customers", "avg_balance")),
    "category_sales": Report(sales.category_sales, sales.store_sale_rejects, ("category",), ("total_text",)),
    "yearly_temperature_stats": Report(temperatures.yearly_temperature_stats, temperatures.temperature_rejects, ("year",), ("min_temp", "max_temp", "avg_text")),
    "yearly_temperature_report": Report(temperatures.yearly_temperature_report, temperatures.temperature_rejects, ("year",), ("summary",)),
    "hot_cold_days": Report(weather.hot_cold_days, weather.weather_rejects, ("date",), ("label",)),
    "hot_cold_days_max_only": Report(weather.hot_cold_days_max_only, partial(weather.weather_rejects, measures=("max",)), ("date",), ("label",)),
    "monthly_token_counts": Report(tokens.monthly_token_counts, tokens.dated_token_rejects, ("month",), ("counts_json",)),
    "host_request_counts": Report(weblogs.host_request_counts, weblogs.access_log_rejects, ("host",), ("n_requests",)),
    "host_sessions": Report(weblogs.host_sessions, weblogs.access_log_rejects, ("host", "started_at"),
                            ("ended_at", "n_requests", "total_bytes", "entry_path", "exit_path")),
    "customer_history": Report(customers.customer_history, customers.customer_rejects, ("cust_key", "valid_from"),
                               ("valid_to", *customers.DETAILS)),
    "token_associations": Report(tokens.token_associations, tokens.dated_token_rejects, ("token_a", "token_b"),
                                 ("n_both", "n_a", "n_b", "lift")),
    "hot_cold_spells": Report(weather.hot_cold_spells, partial(weather.weather_rejects, need_day=True),
                              ("station", "label", "first_day"), ("last_day", "n_days", "extreme")),
    "host_peak_minutes": Report(weblogs.host_peak_minutes, weblogs.access_log_rejects, ("host",), ("peak_requests", "peak_start")),
    "customer_identities": Report(customers.customer_identities, customers.customer_rejects, ("cust_key",), ("group_key", "n_customers")),
    "completed_weather_readings": Report(weather.completed_weather_readings, partial(weather.weather_rejects, need_day=True),
                                         ("station", "day", "measure"), ("value", "gap_days")),
    "sales_total_revisions": Report(sales.sales_total_revisions, sales.dated_sale_rejects, ("month", "category", "load_month"),
                                    ("n_sales", "change", "total", "total_text")),
    "missing_sales_days": Report(sales.missing_sales_days, sales.dated_sale_rejects, ("store", "first_day"), ("last_day", "n_days")),
    "machine_validation": Report(packed.machine_validation, partial(packed.packed_record_rejects, min_fields=packed.TRANSITION_FIELDS),
                                 ("machine",), ("n_states", "n_symbols", "n_ambiguous", "n_missing")),
    "symbol_counts": Report(packed.symbol_counts, packed.packed_record_rejects, ("symbol",), ("n_records",)),
}


def read_lines(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    """Lines ``file, line_no, line`` from a Parquet line table or from raw text files."""
    if input_format == "lines":
        return read_line_table(spark, path)
    if input_format == "text":
        return scan_text_lines(spark, path)
    raise ValueError(f"unknown input format {input_format!r}")


def run_report(spark: SparkSession, name: str, input_path: str, output_path: str,
               input_format: str = "lines", single_file: bool = False, quarantine_path: str | None = None) -> None:
    """Run report ``name`` from ``input_path`` and write its sorted text to ``output_path``.

    With ``quarantine_path``, the lines that the report rejects are written
    there as a Parquet table, each with its reason, before the result is.
    """
    check_output_path(output_path, [input_path])
    report = REPORTS[name]
    lines = read_lines(spark, input_path, input_format)
    if quarantine_path:
        check_output_path(quarantine_path, [input_path, output_path])
        report.rejects(lines).write.mode("overwrite").parquet(quarantine_path)
    result = report.job(lines)
    write_key_value_text(result, output_path, report.keys, report.values, [input_path], single_file)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--input-format", choices=["lines", "text"], default="lines")
    parser.add_argument("--single-file", action="store_true")
    parser.add_argument("--quarantine", help="folder for the rejected lines and their reasons")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the session names none")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"textmill-{args.report}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    run_report(spark, args.report, args.input, args.output, args.input_format, args.single_file, args.quarantine)


if __name__ == "__main__":
    main()
