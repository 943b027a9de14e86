"""Operators that turn raw text into training data: filters, joins, scans, encoders and writers."""
