"""Readers for all supported export formats: Parquet, CSV, spreadsheets and unpacked sheets."""
