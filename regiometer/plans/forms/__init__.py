"""Manually entered indicators, built from exports of the data entry form."""
