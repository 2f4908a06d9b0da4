"""Outputs: gzip CSV per day, one CSV per input file or per dated path."""
