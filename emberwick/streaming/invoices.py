"""Update invoice totals incrementally from a stream of invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from emberwick.operators.sales import (
    INVOICE_KEY,
    invoice_totals,
    prepare_lines,
    valid_sales,
)
from emberwick.sources.tables import RETAIL_LINES_SCHEMA, cast_decimals_to_double
from emberwick.streaming.feeds import FILES_PER_BATCH, for_each_batch, stream_source
from emberwick.streaming.sinks import KeyedTable


def update_invoices(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate newly landed invoice lines and upsert the totals into the ``invoices`` table.

    There is no watermark, because late-arriving lines must always be counted. Each batch writes only
    the invoices that it changed.
    """
    lines = prepare_lines(
        stream_source(spark, landing_dir, RETAIL_LINES_SCHEMA, files_per_batch)
    )
    totals = invoice_totals(valid_sales(lines))
    table = KeyedTable(spark, f"{out_dir}/invoices", totals.schema, INVOICE_KEY)
    for_each_batch(totals, "update", table.upsert, f"{out_dir}/checkpoints/invoices")
    return cast_decimals_to_double(table.read())
