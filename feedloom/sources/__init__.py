"""Inputs: the landing listing, the feed line tables and raw gzip CSV feed files."""
