"""Structured Streaming jobs over delivery files landing in a folder.

Deliveries of different feeds may land in the same folder; a feed is told
apart by its file names (a glob) and has its own delivered header.  CSV
binds a declared schema by position, so each feed is read as its own
stream with its own all-text schema, conformed by column name, and the
feeds are unioned into one query with one checkpoint.
"""
