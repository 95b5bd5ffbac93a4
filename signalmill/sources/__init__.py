"""Readers and writers: input tables, CSV, web services, shapefiles, HTML pages and message topics."""
