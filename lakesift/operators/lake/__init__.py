"""Read, profile and audit a data lake of tab-separated files, each with its own schema."""
