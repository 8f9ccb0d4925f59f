"""Readers and writers: source tables, the lake layout, landing CSV, bronze, JDBC."""
