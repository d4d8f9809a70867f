"""Jobs and reports: modeling, cleaning, player and weather reports, audits, refreshes."""
