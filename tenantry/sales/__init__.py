"""Desk sales from the booking ledger, and how they compare with goals."""
