"""Input schemas and readers, and the shared folder for stage tables, stored
features and models."""
