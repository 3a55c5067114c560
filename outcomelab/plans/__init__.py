"""Jobs composed from the operators; each reads tables from a data folder."""
