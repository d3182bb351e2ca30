"""Models that impute missing circuit data and predict severities for unranked findings."""
