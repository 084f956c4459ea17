"""Readers and writers for listings, landed responses, stored tables, the catalog and JDBC."""
