"""Standings, scoring trends and other metrics for analysts and the dashboard.

Reports use the match table as is: rows are not deduplicated and names are not normalized.
"""
