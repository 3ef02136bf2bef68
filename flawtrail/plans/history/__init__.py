"""Mining runs, stored history and history rollups."""
