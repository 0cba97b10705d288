"""The star schema: table definitions, loaders and reporting views."""
