"""Readers with explicit schemas for tables, daily partitions, API pages, listings and footers."""
