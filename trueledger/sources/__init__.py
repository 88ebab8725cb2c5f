"""Readers and writers: CSV and Parquet scans, lineage, layered tables and sinks."""

from trueledger.sources.files import csv_scan_quoted, csv_sink, ingest_with_lineage, parquet_sink, read_table
from trueledger.sources.layers import LayerStore

__all__ = ["LayerStore", "csv_scan_quoted", "csv_sink", "ingest_with_lineage", "parquet_sink", "read_table"]
