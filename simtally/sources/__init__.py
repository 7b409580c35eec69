"""Readers and writers: Parquet tables, spreadsheet workbooks, JDBC tables and report bundles."""

from simtally.sources.parquet import MARKETS, Market, market_tables, read_table

__all__ = ["MARKETS", "Market", "market_tables", "read_table"]
