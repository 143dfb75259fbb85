"""Readers: table folders, landing-zone listings, file formats and routing."""
