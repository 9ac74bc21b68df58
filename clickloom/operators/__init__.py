"""DataFrame transformations used by the migration and its reports."""
