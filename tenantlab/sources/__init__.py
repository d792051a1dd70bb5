"""Raw-table schemas, readers, writers and generators."""
