"""Referential integrity checks for declared foreign key relations."""
