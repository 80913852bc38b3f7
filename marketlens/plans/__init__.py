"""Marketplace plans: reports, cleaning, key maintenance, locations and audit."""
