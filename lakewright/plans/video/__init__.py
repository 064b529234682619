"""Cleansing jobs, reports and models for the daily trending video statistics."""
