"""The monthly growth table, combining occupancy, churn, retention and sales metrics."""
