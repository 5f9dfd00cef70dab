"""Publish indicators to the portal and read previous releases."""
