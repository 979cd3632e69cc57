"""I/O for input tables, CSV exports, report files, stored tables and scratch directories."""
