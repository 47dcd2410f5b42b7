"""Readers and writers: tables, corpora, ratings, concept responses, reports, OWL."""
