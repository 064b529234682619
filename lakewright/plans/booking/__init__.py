"""Airline group bookings: the pipeline from raw exports to the published table, and its reports."""
