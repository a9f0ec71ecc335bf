"""The load jobs, from landing files through bronze and silver to the gold star schema."""
