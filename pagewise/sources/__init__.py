"""Readers for the input tables and the intake folder."""
