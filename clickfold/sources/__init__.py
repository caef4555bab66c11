"""Reading the raw log and the stored tables, and writing stored state."""
