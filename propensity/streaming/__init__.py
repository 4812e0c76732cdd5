"""Incremental and streaming maintenance of the leaderboard and the master table."""
