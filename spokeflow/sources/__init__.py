"""Readers and writers: landed exports, the station feed, stored tables, databases."""
