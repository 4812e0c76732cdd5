"""Jobs composed from operators: master table, campaign, leaderboard, profiles and models."""
