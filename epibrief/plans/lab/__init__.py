"""Testing metrics from the lab feed by submission, day, seven-day window, week and month."""
