"""Readers and writers: post tables, ZIP drops, landed JSON Lines, CSV exports, result tables."""
