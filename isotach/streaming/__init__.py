"""Structured Streaming jobs that incrementally update stored tables.

Reports can arrive more than a year late and must not be dropped, so no watermarks are used. State
that scales with the station network is kept in Spark's state store. State that scales with data
volume is kept in the stored table itself, and each batch reads only the part it affects.
"""
