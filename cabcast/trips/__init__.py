"""Domain logic for trips, uploads and requests: cleaning rules, features and enrichment."""
