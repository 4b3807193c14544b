"""Composed audit plans, publishing and run bookkeeping."""
