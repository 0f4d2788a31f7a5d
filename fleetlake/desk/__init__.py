"""Service-desk tables (outages, availability, offerings) and reliability reports."""
