"""Readers and writers at the edges of the jobs: the message log, landed feed lines, price bars, staged CSV
objects, append-only tables and replaceable snapshots."""
