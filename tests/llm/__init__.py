"""Tests for the text preparation operators. All texts, pages and chat turns are synthetic."""
