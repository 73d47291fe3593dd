"""Models that estimate values the feeds have not yet reported, and scores that flag revenue at risk."""
