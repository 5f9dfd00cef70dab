"""Resident satisfaction from housing surveys exported as cross-tabs or workbook grids."""
