"""Readers for the workbook's sheet exports."""
