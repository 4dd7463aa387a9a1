"""Import and export of the nested JSON documents that the dashboard loads."""
