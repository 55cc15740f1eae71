"""Readers and writers: landed day files, stored wide matrices, the clean store, reports."""
