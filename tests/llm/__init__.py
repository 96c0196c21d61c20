"""Tests for the corpus operators. All texts, insults, addresses and corrupt records used here are synthetic."""
