"""Readers for delivered data: CSV exports held as bytes, workbooks, and the
scored-customer export."""
