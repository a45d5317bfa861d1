"""End-to-end batch jobs that publish similar users and maintain the result and score tables."""
