"""Catalogue jobs: star load, views, analyses, checks, removals and reports."""
