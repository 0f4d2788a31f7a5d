"""The data catalog: schema drift and repair, crawler runs and role access."""
