"""Readers for the input tables: invoice lines, spreadsheet uploads, partner summaries."""
