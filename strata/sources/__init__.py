"""Readers that turn raw inputs into tables."""
