"""Structured Streaming versions of the loads and reports over incoming sales files.

Each job reads new files from a folder as they arrive, keeps its state in a checkpoint folder
and writes results so that a restart after a stop neither loses nor repeats anything.
"""
