"""Typed readers: the shop's feeds and tables, JSON and text files, topics and catalogs."""
