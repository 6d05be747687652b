"""The star schema of the music service, and the reports built on its activity log."""
