"""Account lifecycle analytics: churn, retention, cohorts and survival."""
