"""Readers for the message log, the stored offsets, the settings tables and the lake listing."""
