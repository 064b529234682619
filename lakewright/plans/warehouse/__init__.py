"""The shop warehouse: loads each incoming CSV file into a star schema exactly once."""
