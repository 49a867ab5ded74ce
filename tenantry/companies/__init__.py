"""Companies and organizations: lookup responses, profiles, corporate families and occupancy share."""
