"""Desk capacity and occupancy metrics, from individual reservables up to company level."""
